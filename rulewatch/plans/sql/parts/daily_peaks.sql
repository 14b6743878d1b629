SELECT rule_id, run_date, max(pct) AS pct FROM $measured_results GROUP BY ALL
