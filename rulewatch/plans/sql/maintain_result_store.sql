SELECT CAST(rule_run_dt AS DATE) AS run_date, count(*) AS stored_rows, count(*) FILTER (origin <> 'kept') AS corrected_rows,
       CAST(sum(col_tot_cnt) AS BIGINT) AS rows_checked, CAST(sum(col_invld_cnt) AS BIGINT) AS rows_invalid,
       avg(col_invld_pct) FILTER (isfinite(col_invld_pct)) AS mean_pct
FROM $merge_result_corrections
GROUP BY ALL
