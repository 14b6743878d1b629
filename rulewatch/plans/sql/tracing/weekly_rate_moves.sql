SELECT rule_id, today_invalid_pct, last_week_avg, diff_from_last_week FROM $rate_deviations
