SELECT table_name, today.daily_count AS today_count, median(CAST(earlier.daily_count AS DOUBLE)) AS usual_count,
       count(*) AS weeks_seen, 100 * (usual_count - today_count) / usual_count AS drop_pct
FROM $daily_table_counts AS today JOIN $daily_table_counts AS earlier USING (table_name)
WHERE today.run_date = '2000-03-13' AND today.run_date - earlier.run_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY table_name, today_count
HAVING weeks_seen >= 3 AND today_count < usual_count / 2
