SELECT * FROM $incremental_rate_baselines
WHERE rule_id IN (SELECT rule_id FROM $measured_results WHERE run_date BETWEEN '1999-09-01' AND '2000-03-11')
