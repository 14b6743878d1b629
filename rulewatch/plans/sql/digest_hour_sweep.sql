WITH runs AS (
    SELECT run_date, min(loaded_at) AS loaded_at
    FROM $dated_results
    WHERE partly_failed AND rule_id IS NOT NULL
    GROUP BY rule_id, rule_run_dt, run_date, col_tot_cnt, col_invld_cnt, col_invld_pct
)
SELECT CAST(digest_hour AS INTEGER) AS digest_hour,
       (SELECT count(*) FROM runs WHERE loaded_at <= run_date + to_hours(24 + digest_hour)) AS reported_runs,
       (SELECT count(*) FROM runs WHERE loaded_at > run_date + to_hours(24 + digest_hour)) AS missed_runs
FROM range(24) AS hours (digest_hour)
