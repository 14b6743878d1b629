SELECT rule_id, run_date, today_invalid_pct, total_count, db_name, src_tbl, data_dmn,
       last_week_avg, last_month_avg, last_3_months_avg, last_6_months_avg,
       CASE WHEN abs(COLUMNS('diff_.*')) <= 1e-9 THEN 0 ELSE COLUMNS('diff_.*') END AS '\0'
FROM $rate_deviations LEFT JOIN $distinct_rule_tables USING (rule_id)
