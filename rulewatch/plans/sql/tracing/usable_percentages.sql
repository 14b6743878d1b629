SELECT rule_id, rule_run_dt, pct AS percent FROM $dated_results
