WITH days AS (
    SELECT *, min(run_date) FILTER (pct <= 0) OVER (PARTITION BY rule_id ORDER BY run_date DESC) AS recovered_on
    FROM $daily_peaks
)
SELECT rule_id, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS failing_days,
       max(pct) AS peak_pct, recovered_on, CAST(recovered_on - first_date AS INTEGER) AS days_to_recover
FROM days
WHERE pct > 0
GROUP BY rule_id, recovered_on
