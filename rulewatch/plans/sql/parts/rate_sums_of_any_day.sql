-- Each table and date twice: summed over all its runs, and over its spiking runs only.
WITH sums AS (
    SELECT spikes_only, db_name, src_tbl AS table_name, data_dmn AS domain, run_date,
           sum(today_invalid_pct) AS invalid_percent, CAST(sum(total_count) AS BIGINT) AS total_count,
           sum(last_week_avg) AS week_avg, sum(last_month_avg) AS month_avg,
           sum(last_3_months_avg) AS quarter_avg, sum(last_6_months_avg) AS biannual_avg,
           sum(diff_from_last_week) AS weekly_diff, sum(diff_from_last_month) AS monthly_diff,
           sum(diff_from_last_3_months) AS quarterly_diff, sum(diff_from_last_6_months) AS biannual_diff
    FROM (SELECT *, unnest([false, true]) AS spikes_only FROM $deviations_of_any_day)
    LEFT JOIN $distinct_rule_tables USING (rule_id)
    WHERE NOT spikes_only OR distance > 50
    GROUP BY ALL
)
SELECT spikes_only, db_name, table_name, domain, run_date,
       CASE WHEN abs(invalid_percent) <= 1e-9 THEN 0 ELSE invalid_percent END AS invalid_percent, total_count,
       CASE WHEN abs(COLUMNS('.*_avg|.*_diff')) <= 1e-9 THEN 0 ELSE COLUMNS('.*_avg|.*_diff') END AS '\0'
FROM sums
