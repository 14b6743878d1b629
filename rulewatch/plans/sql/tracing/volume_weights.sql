SELECT rule_id, table_name, max(today_count) AS today_total_count,
       count(week_count) AS week_pairs, count(quarter_count) AS quarter_pairs
FROM $volume_pairs
GROUP BY ALL
