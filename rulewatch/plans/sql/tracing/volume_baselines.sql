SELECT table_name, max(today_count) AS today_total_count,
       avg(week_count) AS last_week_avg, avg(quarter_count) AS last_3_months_avg
FROM $volume_pairs
GROUP BY ALL
