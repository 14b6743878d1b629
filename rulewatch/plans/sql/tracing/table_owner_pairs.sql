SELECT table_name, * EXCLUDE (table_name) FROM $owner_thresholds JOIN $volume_trend_report USING (table_name)
