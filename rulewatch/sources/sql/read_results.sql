SELECT *, CAST(rule_run_dt AS DATE) AS run_date FROM rule_results
