SELECT report.*
FROM $volume_trend_report AS report
JOIN $volume_fractions AS exact ON report.table_name IS NOT DISTINCT FROM exact.table_name
WHERE week_growth > week_pairs OR quarter_growth > quarter_pairs
