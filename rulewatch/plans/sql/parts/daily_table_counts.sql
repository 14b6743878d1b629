SELECT src_tbl AS table_name, run_date, max(col_tot_cnt) AS daily_count
FROM $dated_results JOIN rule_catalog USING (rule_id)
WHERE is_active_flg = 'Y' AND src_tbl IS NOT NULL AND run_date IS NOT NULL AND col_tot_cnt >= 0
GROUP BY ALL
