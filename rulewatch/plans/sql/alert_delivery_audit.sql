WITH owed AS (
    SELECT 'digest' AS job, run_date + 1 AS as_of, domain AS alert_key, recipient
    FROM $all_findings JOIN $owner_items USING (domain)
    UNION
    SELECT 'rate', run_date + 1, domain, recipient FROM $rate_spike_backfill JOIN $owner_items USING (domain)
    UNION
    SELECT 'volume', run_date + 1, table_name, recipient FROM $replayed_growth JOIN $owner_items USING (table_name)
    WHERE threshold < week_diff AND threshold < quarter_diff
),
due AS (SELECT *, true AS is_due FROM owed WHERE as_of <= (SELECT max(as_of) FROM delivery_log)),
tried AS (
    SELECT job, as_of, alert_key, recipient, bool_or(outcome IS NOT DISTINCT FROM 'sent') AS sent
    FROM delivery_log GROUP BY ALL
)
SELECT job, as_of, alert_key, count(is_due) AS due_recipients, count(is_due) FILTER (sent) AS reached,
       count(is_due) FILTER (NOT sent) AS failed, count(is_due) FILTER (sent IS NULL) AS never_tried,
       count(*) FILTER (sent AND is_due IS NULL) AS wrongly_reached
FROM due FULL JOIN tried USING (job, as_of, alert_key, recipient)
GROUP BY ALL
