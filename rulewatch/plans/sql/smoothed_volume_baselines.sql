WITH RECURSIVE counts AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_date) AS step FROM $daily_table_counts
),
smoothed AS (
    SELECT *, CAST(daily_count AS DOUBLE) AS level, CAST(0 AS DOUBLE) AS trend FROM counts WHERE step = 1
    UNION ALL
    SELECT counts.*, 0.3 * CAST(counts.daily_count AS DOUBLE) + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed JOIN counts ON counts.table_name = smoothed.table_name AND counts.step = smoothed.step + 1
)
SELECT table_name, step AS days_seen, run_date AS last_date, daily_count AS last_count,
       level AS smoothed_level, level + trend AS next_expected
FROM smoothed
QUALIFY step = max(step) OVER (PARTITION BY table_name)
