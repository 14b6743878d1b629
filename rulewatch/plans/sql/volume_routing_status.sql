SELECT table_name AS alert_key,
       CASE WHEN table_name IS NULL THEN 'no_key'
            WHEN bool_or(breached AND trim(tech_owner_email, ', ') <> '') THEN 'ready'
            WHEN bool_or(has_owner) AND count(threshold) = 0 THEN 'bad_threshold'
            WHEN count(threshold) > 0 AND count(*) FILTER (breached) = 0 THEN 'below_threshold'
            ELSE 'no_owner' END AS status
FROM (
    SELECT *, week_diff > threshold AND quarter_diff > threshold AS breached
    FROM $volume_trend_report LEFT JOIN (SELECT *, true AS has_owner FROM $owner_thresholds) USING (table_name)
)
GROUP BY table_name
