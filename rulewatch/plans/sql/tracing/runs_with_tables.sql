SELECT * FROM $run_day_results LEFT JOIN $distinct_rule_tables USING (rule_id)
