SELECT * FROM $run_day_results JOIN rule_catalog USING (rule_id)
