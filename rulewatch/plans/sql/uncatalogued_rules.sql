SELECT rule_id, count(*) AS runs, count(*) FILTER (pct > 0) AS failing_runs,
       min(rule_run_dt) AS first_run_at, max(rule_run_dt) AS last_run_at
FROM $dated_results ANTI JOIN rule_catalog USING (rule_id)
GROUP BY rule_id
