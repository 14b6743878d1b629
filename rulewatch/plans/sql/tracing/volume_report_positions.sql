SELECT table_name, row_number() OVER (ORDER BY table_name NULLS FIRST) AS position FROM $volume_trend_report
