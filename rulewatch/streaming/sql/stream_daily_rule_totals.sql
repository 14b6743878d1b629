SELECT rule_id, run_date, count(*) AS runs, count(pct) AS pct_runs, avg(pct) AS mean_pct,
       max(col_tot_cnt) AS max_total, CAST(sum(col_invld_cnt) AS BIGINT) AS rows_invalid
FROM $dated_results
WHERE rule_id IS NOT NULL AND run_date IS NOT NULL
GROUP BY ALL
