SELECT rule_id,
       avg(pct) FILTER (run_date BETWEEN '2000-03-05' AND '2000-03-11') AS last_week_avg,
       avg(pct) FILTER (run_date BETWEEN '2000-02-01' AND '2000-02-29') AS last_month_avg,
       avg(pct) FILTER (run_date BETWEEN '1999-12-01' AND '2000-02-29') AS last_3_months_avg,
       avg(pct) FILTER (run_date BETWEEN '1999-09-01' AND '2000-02-29') AS last_6_months_avg
FROM $dated_results
WHERE rule_id IS NOT NULL
GROUP BY rule_id
