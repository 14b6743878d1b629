SELECT CAST(threshold AS INTEGER) AS threshold, count(rule_id) AS spike_runs,
       count(DISTINCT (rule_id, run_date)) FILTER (rule_id IS NOT NULL) AS spike_rule_days,
       count(DISTINCT rule_id) AS spike_rules
FROM range(10, 100, 10) AS thresholds (threshold) LEFT JOIN $replayed_distances ON round(distance, 6) > threshold
GROUP BY ALL
