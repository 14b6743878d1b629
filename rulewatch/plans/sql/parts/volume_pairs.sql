-- Every history row of a rule paired with every run-day row of it.
WITH matched AS (SELECT * FROM $dated_results JOIN rule_catalog USING (rule_id) WHERE is_active_flg = 'Y')
SELECT rule_id, history.src_tbl AS table_name, today.col_tot_cnt AS today_count,
       CASE WHEN history.run_date BETWEEN '2000-03-05' AND '2000-03-11' THEN history.col_tot_cnt END AS week_count,
       CASE WHEN history.run_date < '2000-03-01' THEN history.col_tot_cnt END AS quarter_count
FROM matched AS history JOIN matched AS today USING (rule_id)
WHERE history.run_date > '1999-12-14' AND today.run_date = '2000-03-13'
