WITH RECURSIVE series AS (SELECT * FROM $daily_peaks),
segments AS (
    SELECT rule_id, min(run_date) AS first_date, max(run_date) AS last_date FROM series GROUP BY rule_id
    UNION ALL
    SELECT rule_id, unnest([first_date, next_date]), unnest([run_date, last_date])
    FROM (
        SELECT *
        FROM (
            SELECT *, left_sum / a - right_sum / b AS shift
            FROM (
                SELECT *, lead(run_date) OVER so_far AS next_date,
                       count(*) OVER so_far AS a, count(*) OVER whole - a AS b,
                       sum(pct) OVER so_far AS left_sum, sum(pct) OVER whole - left_sum AS right_sum
                FROM segments JOIN series USING (rule_id)
                WHERE run_date BETWEEN first_date AND last_date
                WINDOW whole AS (PARTITION BY rule_id, first_date), so_far AS (whole ORDER BY run_date)
            )
            WHERE a >= 14 AND b >= 14
            QUALIFY a * b * shift * shift
                 >= max(a * b * shift * shift) OVER (PARTITION BY rule_id, first_date) * (1 - 1e-9)
        )
        QUALIFY run_date = min(run_date) OVER (PARTITION BY rule_id, first_date)
    )
    WHERE abs(shift) > 10.000001
)
SELECT rule_id, first_date, last_date, count(*) AS days_seen, avg(pct) AS mean_pct
FROM (SELECT rule_id, first_date, min(last_date) AS last_date FROM segments GROUP BY ALL) JOIN series USING (rule_id)
WHERE run_date BETWEEN first_date AND last_date
GROUP BY ALL
