SELECT run_date, table_name, week_diff, quarter_diff, count(*) AS breached_rows
FROM $replayed_growth JOIN $owner_thresholds USING (table_name)
WHERE threshold < week_diff AND threshold < quarter_diff
GROUP BY ALL
