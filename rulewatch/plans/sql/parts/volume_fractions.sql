-- Each table's means, and its growth against them, as whole numerators over the number of pairs.
SELECT table_name, max(today_count) AS today_total_count,
       sum(week_count) AS week_sum, CAST(greatest(count(week_count), 1) AS HUGEINT) AS week_pairs,
       sum(quarter_count) AS quarter_sum, CAST(greatest(count(quarter_count), 1) AS HUGEINT) AS quarter_pairs,
       today_total_count * week_pairs - coalesce(week_sum, 0) AS week_growth,
       today_total_count * quarter_pairs - coalesce(quarter_sum, 0) AS quarter_growth
FROM $volume_pairs
GROUP BY table_name
