WITH counts AS (
    SELECT src_tbl AS table_name, run_date, max(col_tot_cnt) AS rule_count,
           max(max(col_tot_cnt)) OVER (PARTITION BY src_tbl, run_date) AS largest
    FROM $dated_results JOIN $active_catalog_rows USING (rule_id)
    WHERE src_tbl IS NOT NULL AND run_date IS NOT NULL AND col_tot_cnt >= 0
    GROUP BY src_tbl, run_date, rule_id
)
SELECT table_name, run_date, count(*) AS rules_run,
       count(*) FILTER (10 * rule_count::HUGEINT < 9 * largest::HUGEINT) AS short_rules,
       min(rule_count) AS smallest_count, max(rule_count) AS largest_count
FROM counts
GROUP BY ALL
HAVING short_rules > 0
