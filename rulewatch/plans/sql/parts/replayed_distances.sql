-- Every result's largest distance from the baselines of the day after it.
WITH results AS (SELECT * FROM $dated_results WHERE run_date IS NOT NULL AND pct IS NOT NULL),
days AS (
    SELECT DISTINCT rule_id, run_date AS day,
           run_date + 1 - CAST(dayofweek(run_date + 1) AS INTEGER) AS sunday,
           date_trunc('month', run_date + 1) AS first
    FROM results
),
baselines AS (
    SELECT rule_id, day AS run_date,
           avg(pct) FILTER (results.run_date >= sunday - 7 AND results.run_date < sunday) AS week,
           avg(pct) FILTER (results.run_date >= first - INTERVAL 1 MONTH AND results.run_date < first) AS one,
           avg(pct) FILTER (results.run_date >= first - INTERVAL 3 MONTH AND results.run_date < first) AS three,
           avg(pct) FILTER (results.run_date >= first - INTERVAL 6 MONTH AND results.run_date < first) AS six
    FROM days JOIN results USING (rule_id)
    GROUP BY rule_id, day
)
SELECT rule_id, run_date,
       greatest(abs(pct - coalesce(week, 0)), abs(pct - coalesce(one, 0)),
                abs(pct - coalesce(three, 0)), abs(pct - coalesce(six, 0))) AS distance
FROM results LEFT JOIN baselines USING (rule_id, run_date)
