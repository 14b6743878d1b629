SELECT job, DATE '2000-03-14' AS as_of, alert_key, row_count, to_header, subject
FROM (
    SELECT 'digest' AS job, * FROM $digest_envelopes
    UNION ALL BY NAME SELECT 'rate' AS job, * FROM $rate_envelopes
    UNION ALL BY NAME SELECT 'volume' AS job, CAST(1 AS BIGINT) AS row_count, * FROM $volume_envelopes
)
