WITH changes AS (
    SELECT * FROM catalog_changes
    WHERE rule_id IS NOT NULL AND change_type IN ('U', 'D')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY rule_id, changed_at)
)
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month_start,
       CASE WHEN change_type = 'U' THEN upper(data_dmn) END AS domain,
       CASE WHEN change_id IS NULL THEN 'unlogged'
            WHEN change_type = 'D' THEN 'deleted'
            WHEN is_active_flg = 'Y' THEN 'active'
            ELSE 'inactive' END AS rule_state,
       count(*) AS failing_runs, count(DISTINCT results.rule_id) AS rule_count
FROM (SELECT * FROM $dated_results WHERE partly_failed) AS results
ASOF LEFT JOIN changes ON results.rule_id = changes.rule_id AND rule_run_dt >= changed_at
GROUP BY ALL
