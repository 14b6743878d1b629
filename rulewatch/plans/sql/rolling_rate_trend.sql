SELECT rule_id, day AS run_date, count(*) FILTER (run_date = day) AS runs, avg(pct) FILTER (run_date = day) AS day_avg,
       avg(pct) FILTER (run_date > day - 7) AS avg_7d, avg(pct) AS avg_30d
FROM (SELECT rule_id, run_date AS day FROM $daily_peaks) JOIN $measured_results USING (rule_id)
WHERE run_date BETWEEN day - 29 AND day
GROUP BY rule_id, day
