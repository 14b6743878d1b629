WITH pairs AS (
    SELECT DISTINCT a.rule_id AS rule_a, b.rule_id AS rule_b
    FROM rule_catalog AS a JOIN rule_catalog AS b USING (db_name, src_tbl)
    WHERE a.rule_id < b.rule_id
),
first_rules AS MATERIALIZED (SELECT * FROM pairs JOIN $daily_peaks ON rule_id = rule_a)
SELECT rule_a, rule_b, count(*) AS shared_days, corr(a.pct, b.pct) AS correlation
FROM first_rules AS a JOIN $daily_peaks AS b ON b.rule_id = rule_b AND a.run_date = b.run_date
GROUP BY ALL
HAVING shared_days >= 20 AND correlation >= 0.9 AND min(a.pct) < max(a.pct) AND min(b.pct) < max(b.pct)
