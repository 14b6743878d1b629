SELECT alert_key, recipient, row_count, count(attempt_id) AS earlier_attempts
FROM (SELECT domain AS alert_key, recipient, row_count FROM $finding_counts JOIN $owner_addresses USING (domain))
LEFT JOIN (SELECT * FROM delivery_log WHERE job = 'digest' AND as_of = '2000-03-14') USING (alert_key, recipient)
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'sent') = 0
