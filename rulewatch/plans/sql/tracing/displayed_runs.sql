SELECT upper(data_dmn) AS domain, rule_id, strftime(run_date, '%Y-%m-%d') AS rule_run_date, src_tbl AS table_name,
       src_col AS column_name, dq_pillar, meas_rule_desc AS rule_description, col_tot_cnt AS total_count,
       col_invld_cnt AS invalid_count, col_invld_pct AS invalid_percent
FROM $catalogued_runs
