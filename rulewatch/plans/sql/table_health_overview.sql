SELECT table_name, coalesce(findings, 0) AS findings, worst_percent, coalesce(rate_spike, false) AS rate_spike,
       today_total_count, week_diff, quarter_diff
FROM (SELECT table_name, count(*) AS findings, max(invalid_percent) AS worst_percent FROM $invalid_digest GROUP BY ALL)
FULL JOIN (SELECT DISTINCT table_name, true AS rate_spike FROM $rate_spike_report) USING (table_name)
FULL JOIN $volume_trend_report USING (table_name)
WHERE table_name IS NOT NULL
