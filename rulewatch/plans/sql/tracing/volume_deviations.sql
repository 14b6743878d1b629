SELECT * FROM $volume_trend_report
