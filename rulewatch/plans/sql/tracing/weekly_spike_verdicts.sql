SELECT *, abs(diff_from_last_week) > 50 AS is_spike FROM $weekly_rate_moves
