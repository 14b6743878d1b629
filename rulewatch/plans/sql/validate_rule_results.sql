SELECT run_date, count(*) AS rows_read,
       count(*) FILTER (fault = 1) AS no_key, count(*) FILTER (fault = 2) AS bad_count,
       count(*) FILTER (fault = 3) AS empty_table, count(*) FILTER (fault = 4) AS bad_pct,
       count(*) FILTER (fault = 5) AS pct_mismatch, count(*) FILTER (fault IS NULL) AS clean_rows
FROM (
    SELECT run_date,
           CASE WHEN rule_id IS NULL OR rule_run_dt IS NULL THEN 1
                WHEN col_tot_cnt IS NULL OR col_invld_cnt IS NULL OR col_tot_cnt < 0 OR col_invld_cnt < 0
                  OR col_invld_cnt > col_tot_cnt THEN 2
                WHEN col_tot_cnt = 0 THEN 3
                WHEN pct IS NULL OR pct < 0 OR pct > 100 THEN 4
                WHEN abs(pct - 100 * CAST(col_invld_cnt AS DOUBLE) / col_tot_cnt) > 0.01 THEN 5 END AS fault
    FROM $dated_results
)
GROUP BY run_date
