WITH RECURSIVE failing AS (
    SELECT DISTINCT rule_id, run_date FROM $dated_results WHERE partly_failed AND rule_id IS NOT NULL
),
notices AS (
    SELECT rule_id, min(run_date) AS notice_date, CAST(1 AS BIGINT) AS notice_no FROM failing GROUP BY rule_id
    UNION ALL
    SELECT rule_id, min(run_date), notice_no + 1
    FROM notices JOIN failing USING (rule_id)
    WHERE run_date >= notice_date + 7
    GROUP BY rule_id, notice_no
)
SELECT rule_id, notice_date, notice_no, count(*) - 1 AS held_back_days
FROM notices JOIN failing USING (rule_id)
WHERE run_date BETWEEN notice_date AND notice_date + 6
GROUP BY ALL
