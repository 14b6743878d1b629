SELECT run_date, count(*) AS stored_rows, count(DISTINCT rule_id) AS rule_count,
       CAST(sum(col_tot_cnt) AS BIGINT) AS rows_checked, avg(pct) AS mean_pct, max(loaded_at) AS last_loaded_at
FROM (
    SELECT rule_id, rule_run_dt, run_date, col_tot_cnt, col_invld_cnt, pct, min(loaded_at) AS loaded_at
    FROM $dated_results
    WHERE rule_id IS NOT NULL AND rule_run_dt IS NOT NULL
    GROUP BY ALL
)
GROUP BY run_date
