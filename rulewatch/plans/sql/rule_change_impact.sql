SELECT change_id, changes.rule_id, changed_at,
       count(pct) FILTER (rule_run_dt < changed_at) AS runs_before,
       avg(pct) FILTER (rule_run_dt < changed_at) AS mean_before,
       count(pct) FILTER (rule_run_dt >= changed_at) AS runs_after,
       avg(pct) FILTER (rule_run_dt >= changed_at) AS mean_after
FROM catalog_changes AS changes
LEFT JOIN $measured_results AS results
  ON results.rule_id = changes.rule_id
 AND rule_run_dt >= changed_at - INTERVAL 14 DAY AND rule_run_dt < changed_at + INTERVAL 14 DAY
WHERE change_type = 'U' AND changes.rule_id IS NOT NULL
GROUP BY ALL
