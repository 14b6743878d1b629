WITH history AS (
    SELECT rule_id, pct, median(pct) OVER (PARTITION BY rule_id) AS median_pct
    FROM $measured_results
    WHERE run_date BETWEEN DATE '2000-03-13' - 90 AND '2000-03-12'
),
spread AS (
    SELECT rule_id, count(*) AS history_runs, median_pct, median(abs(pct - median_pct)) AS mad_pct
    FROM history GROUP BY ALL
)
SELECT rule_id, rule_run_dt, col_invld_pct, history_runs, median_pct, mad_pct
FROM $measured_results JOIN spread USING (rule_id)
WHERE run_date = '2000-03-13' AND history_runs >= 10
  AND round(abs(pct - median_pct), 6) > greatest(1, round(5 * mad_pct, 6))
