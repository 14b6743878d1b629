SELECT rule_id, rule_run_dt, today_invalid_pct AS col_invld_pct, distance AS largest_distance
FROM $deviations_of_any_day
WHERE rule_id IS NOT NULL AND run_date BETWEEN '2000-03-12' AND '2000-03-18' AND distance > 50
