WITH growth AS (
    SELECT table_name, today.daily_count - sum(earlier.daily_count) / count(*) AS growth
    FROM $daily_table_counts AS today JOIN $daily_table_counts AS earlier USING (table_name)
    WHERE today.run_date - earlier.run_date - dayofweek(today.run_date) BETWEEN 1 AND 7
    GROUP BY table_name, today.run_date, today.daily_count
),
candidates AS (SELECT DISTINCT table_name, CAST(greatest(ceil(growth), 0) AS BIGINT) AS candidate FROM growth)
SELECT table_name, count(*) AS days_seen, candidate AS suggested_threshold,
       count(*) FILTER (growth > candidate) AS days_above
FROM candidates JOIN growth USING (table_name)
GROUP BY table_name, candidate
HAVING days_seen >= 30 AND days_above * 50 <= days_seen
QUALIFY candidate = min(candidate) OVER (PARTITION BY table_name)
