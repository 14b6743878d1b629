WITH watches AS (SELECT DISTINCT recipient, upper(domain) AS domain, table_name FROM $owner_items)
SELECT recipient, w.domain, w.table_name, count(r.table_name) AS rate_rows,
       max(greatest(weekly_diff, monthly_diff, quarterly_diff, biannual_diff)) AS largest_rate_diff,
       week_diff, quarter_diff
FROM watches AS w
LEFT JOIN $rate_growth_report AS r ON r.table_name = w.table_name AND upper(r.domain) = w.domain
LEFT JOIN $volume_growth_report AS v ON v.table_name = w.table_name
WHERE r.table_name IS NOT NULL OR v.table_name IS NOT NULL
GROUP BY ALL
