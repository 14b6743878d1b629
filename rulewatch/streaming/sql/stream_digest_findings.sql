SELECT domain, src_tbl AS table_name, src_col AS column_name,
       rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, col_invld_pct
FROM $all_findings
