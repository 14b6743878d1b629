SELECT recipient, last_reached, min(as_of) AS failing_since, count(DISTINCT as_of) AS failed_days, owner_rows
FROM delivery_log
LEFT JOIN (
    SELECT recipient, max(as_of) AS last_reached FROM delivery_log WHERE outcome = 'sent' GROUP BY recipient
) USING (recipient)
JOIN (
    SELECT recipient, count(*) AS owner_rows
    FROM (
        SELECT unnest(list_distinct([trim(item, ' ') FOR item IN string_split(tech_owner_email, ',')])) AS recipient
        FROM data_owners
    )
    WHERE recipient <> ''
    GROUP BY recipient
) USING (recipient)
WHERE last_reached IS NULL OR as_of > last_reached
GROUP BY ALL
HAVING failed_days >= 2
