WITH addressees AS (
    SELECT unnest(['digest', 'rate']) AS job, domain AS alert_key, recipient FROM $owner_addresses
    UNION ALL SELECT 'volume', table_name, recipient FROM $breach_recipients
)
SELECT recipient,
       count(*) FILTER (job = 'digest') AS digest_alerts,
       count(*) FILTER (job = 'rate') AS rate_alerts,
       count(*) FILTER (job = 'volume') AS volume_alerts,
       string_agg(subject, chr(10) ORDER BY subject) AS subjects
FROM $daily_alert_run JOIN addressees USING (job, alert_key)
GROUP BY recipient
