SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY sum(col_invld_cnt) DESC, rule_id) AS severity_rank,
       rule_id, count(*) AS failing_runs, CAST(sum(col_invld_cnt) AS BIGINT) AS rows_invalid
FROM $dated_results
JOIN (SELECT DISTINCT rule_id, upper(data_dmn) AS domain FROM $active_catalog_rows) USING (rule_id)
WHERE run_date BETWEEN '2000-02-13' AND '2000-03-13' AND col_invld_cnt > 0 AND domain IS NOT NULL
GROUP BY domain, rule_id
QUALIFY severity_rank <= 10
