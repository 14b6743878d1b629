SELECT * FROM $rate_trend_report
