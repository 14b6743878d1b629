-- Every result against the baselines of the default as_of.
SELECT rule_id, run_date, pct AS today_invalid_pct, col_tot_cnt AS total_count,
       last_week_avg, last_month_avg, last_3_months_avg, last_6_months_avg,
       pct - coalesce(last_week_avg, 0) AS diff_from_last_week,
       pct - coalesce(last_month_avg, 0) AS diff_from_last_month,
       pct - coalesce(last_3_months_avg, 0) AS diff_from_last_3_months,
       pct - coalesce(last_6_months_avg, 0) AS diff_from_last_6_months,
       rule_run_dt,
       greatest(abs(diff_from_last_week), abs(diff_from_last_month),
                abs(diff_from_last_3_months), abs(diff_from_last_6_months)) AS distance
FROM $dated_results LEFT JOIN $rate_baselines USING (rule_id)
