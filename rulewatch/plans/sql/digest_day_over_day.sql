WITH today AS (SELECT domain, rule_id, run_date, count(*) AS found FROM $all_findings GROUP BY ALL),
yesterday AS (SELECT domain, rule_id, run_date + 1 AS run_date, found AS found_before FROM today)
SELECT domain, run_date, CAST(coalesce(sum(found), 0) AS BIGINT) AS findings,
       count(*) FILTER (found_before IS NULL) AS new_rules,
       count(found + found_before) AS continuing_rules,
       count(*) FILTER (found IS NULL) AS cleared_rules
FROM today FULL JOIN yesterday USING (domain, rule_id, run_date)
WHERE run_date <= (SELECT max(CAST(rule_run_dt AS DATE)) FROM rule_results)
GROUP BY ALL
