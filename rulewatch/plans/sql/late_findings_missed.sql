SELECT rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, col_invld_pct, min(loaded_at) AS first_loaded_at,
       date_sub('minute', run_date + INTERVAL 30 HOUR, first_loaded_at) AS minutes_late
FROM $dated_results
WHERE partly_failed AND rule_id IS NOT NULL
GROUP BY rule_id, rule_run_dt, run_date, col_tot_cnt, col_invld_cnt, col_invld_pct
HAVING first_loaded_at > run_date + INTERVAL 30 HOUR
