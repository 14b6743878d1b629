SELECT rule_id, CAST(date_trunc('month', run_date) AS DATE) AS month_start, count(*) AS runs,
       avg(pct) AS mean_pct, CAST(sum(col_invld_cnt) AS BIGINT) AS rows_invalid
FROM $dated_results
WHERE run_date < '1999-09-01'
GROUP BY ALL
