SELECT rule_id, rule_run_dt, db_name, src_tbl, data_dmn, col_tot_cnt, pct AS col_invld_pct,
       CASE WHEN col_tot_cnt = 0 THEN 'empty_table'
            WHEN col_tot_cnt IS NULL OR pct IS NULL OR pct < 0 THEN 'unreadable'
            WHEN pct >= 100 THEN 'total_failure' END AS reason
FROM $dated_results JOIN (SELECT DISTINCT rule_id, db_name, src_tbl, data_dmn FROM $active_catalog_rows) USING (rule_id)
WHERE run_date = '2000-03-13' AND reason IS NOT NULL
