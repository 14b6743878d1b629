SELECT rule_id, run_date, today_invalid_pct, total_count, COLUMNS('^last_') FROM $rate_deviations
