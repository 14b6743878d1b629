SELECT rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, pct AS col_invld_pct,
       CAST(DATE '2000-03-14' - run_date AS INTEGER) AS age_days
FROM $dated_results
WHERE rule_id IS NOT NULL AND run_date < '2000-03-14'
QUALIFY row_number() OVER (
    PARTITION BY rule_id ORDER BY rule_run_dt DESC, loaded_at DESC, col_tot_cnt DESC, col_invld_cnt DESC, pct DESC
) = 1
