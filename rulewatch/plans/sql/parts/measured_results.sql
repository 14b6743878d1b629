SELECT * FROM $dated_results WHERE rule_id IS NOT NULL AND run_date IS NOT NULL AND pct IS NOT NULL
