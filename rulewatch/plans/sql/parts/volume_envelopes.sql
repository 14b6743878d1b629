-- The volume messages without their bodies.
SELECT table_name AS alert_key, week_diff, quarter_diff,
       string_agg(recipient, ', ' ORDER BY recipient) AS to_header,
       '<DEV> Spike Alert - ' || table_name || ' - 14 March 2000' AS subject
FROM $volume_trend_report JOIN $breach_recipients USING (table_name)
GROUP BY ALL
