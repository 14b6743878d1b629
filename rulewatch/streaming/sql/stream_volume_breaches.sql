WITH judged AS (
    SELECT table_name, run_date, col_tot_cnt,
           avg(col_tot_cnt) FILTER (run_date BETWEEN '2000-03-05' AND '2000-03-11') OVER whole_table AS week,
           avg(col_tot_cnt) FILTER (run_date BETWEEN '1999-12-15' AND '2000-02-29') OVER whole_table AS quarter
    FROM $dated_results JOIN (SELECT DISTINCT rule_id, src_tbl AS table_name FROM $active_catalog_rows) USING (rule_id)
    WINDOW whole_table AS (PARTITION BY table_name)
)
SELECT DISTINCT table_name, run_date, recipient
FROM judged JOIN $owner_items USING (table_name)
WHERE run_date BETWEEN '2000-03-12' AND '2000-03-18'
  AND col_tot_cnt - coalesce(week, 0) > threshold AND col_tot_cnt - coalesce(quarter, 0) > threshold
