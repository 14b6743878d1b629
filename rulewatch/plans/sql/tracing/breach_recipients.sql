SELECT DISTINCT table_name, recipient
FROM $volume_trend_report JOIN $owner_items USING (table_name)
WHERE threshold < week_diff AND threshold < quarter_diff
