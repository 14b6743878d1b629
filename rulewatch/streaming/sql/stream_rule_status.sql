SELECT rule_id, count(*) AS runs, max(rule_run_dt) AS last_run_at,
       first(pct ORDER BY rule_run_dt DESC, pct DESC) AS last_pct,
       CASE WHEN last_pct > 0 THEN 'failing' ELSE 'passing' END AS status,
       max(rule_run_dt) FILTER (pct > 0) AS last_fail_at, max(rule_run_dt) FILTER (pct <= 0) AS last_pass_at
FROM $measured_results
GROUP BY rule_id
