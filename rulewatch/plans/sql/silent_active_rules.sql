WITH days AS (SELECT DISTINCT rule_id, run_date FROM $dated_results),
gaps AS (
    SELECT *, run_date - lag(run_date) OVER (PARTITION BY rule_id ORDER BY run_date) AS gap
    FROM days WHERE run_date < '2000-03-13'
)
SELECT rule_id, max(run_date) AS last_run_date, CAST(DATE '2000-03-13' - last_run_date AS INTEGER) AS days_silent,
       CAST(max(gap) AS INTEGER) AS longest_gap,
       CASE WHEN last_run_date IS NULL THEN 'never_ran'
            WHEN days_silent <= longest_gap THEN 'within_schedule'
            ELSE 'overdue' END AS status
FROM $active_catalog_rows
ANTI JOIN (SELECT rule_id FROM days WHERE run_date = '2000-03-13') USING (rule_id)
LEFT JOIN gaps USING (rule_id)
WHERE rule_id IS NOT NULL
GROUP BY rule_id
