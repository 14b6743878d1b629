WITH bad_runs AS (
    SELECT table_name, rule_run_dt, pct,
           lag(rule_run_dt) OVER (PARTITION BY table_name ORDER BY rule_run_dt) + INTERVAL 2 HOUR AS reach
    FROM $measured_results JOIN (SELECT DISTINCT rule_id, src_tbl AS table_name FROM rule_catalog) USING (rule_id)
    WHERE pct > 50 AND table_name IS NOT NULL
)
SELECT table_name, min(rule_run_dt) AS first_run_at, max(rule_run_dt) AS last_run_at,
       count(*) AS runs, max(pct) AS peak_pct
FROM (
    SELECT *, count(*) FILTER (rule_run_dt > reach) OVER (PARTITION BY table_name ORDER BY rule_run_dt) AS burst
    FROM bad_runs
)
GROUP BY table_name, burst
