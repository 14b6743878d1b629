SELECT * FROM $volume_trend_report WHERE table_name = 'usage_events'
