SELECT domain, window_start, count(*) AS runs, CAST(sum(col_tot_cnt) AS BIGINT) AS rows_checked,
       CAST(sum(col_invld_cnt) AS BIGINT) AS rows_invalid, 100 * sum(col_invld_cnt) / sum(col_tot_cnt) AS invalid_pct
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, rule_run_dt) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM rule_results JOIN $rule_domains USING (rule_id)
    WHERE rule_run_dt IS NOT NULL AND col_tot_cnt > 0 AND col_invld_cnt BETWEEN 0 AND col_tot_cnt
)
GROUP BY ALL
