SELECT rule_id, rule_run_dt, CASE WHEN run_date BETWEEN '2000-03-05' AND '2000-03-11' THEN pct END AS week_percent
FROM $dated_results
