SELECT * EXCLUDE (rule_run_dt, distance) FROM $deviations_of_any_day WHERE run_date = '2000-03-13'
