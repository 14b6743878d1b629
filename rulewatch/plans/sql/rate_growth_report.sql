SELECT * FROM $rate_trend_report WHERE weekly_diff > 1 OR monthly_diff > 1 OR quarterly_diff > 1 OR biannual_diff > 1
