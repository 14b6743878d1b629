-- Results with their date, their percentage if it is finite, and whether they partly failed.
SELECT *,
       CAST(rule_run_dt AS DATE) AS run_date,
       CASE WHEN isfinite(col_invld_pct) THEN col_invld_pct END AS pct,
       col_invld_pct > 0 AND col_invld_pct < 100 AND col_tot_cnt <> 0 AND rule_run_dt IS NOT NULL AS partly_failed
FROM rule_results
