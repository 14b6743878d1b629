SELECT * FROM $rate_trend_report
WHERE abs(weekly_diff) > 50 OR abs(monthly_diff) > 50 OR abs(quarterly_diff) > 50 OR abs(biannual_diff) > 50
