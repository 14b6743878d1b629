WITH labelled AS (
    SELECT *, unnest(['domain_pillar', 'domain', 'pillar', 'all']) AS grain
    FROM $dated_results
    LEFT JOIN (
        SELECT rule_id, min(upper(data_dmn)) AS rule_domain, min(upper(dq_pillar)) AS rule_pillar
        FROM rule_catalog GROUP BY rule_id
    ) USING (rule_id)
    WHERE run_date IS NOT NULL AND col_tot_cnt > 0 AND col_invld_cnt BETWEEN 0 AND col_tot_cnt
)
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month_start, grain,
       CASE WHEN grain LIKE 'domain%' THEN rule_domain END AS domain,
       CASE WHEN grain LIKE '%pillar' THEN rule_pillar END AS pillar,
       count(*) AS runs, count(*) FILTER (col_invld_cnt = 0) AS passed_runs,
       CAST(sum(col_tot_cnt) AS BIGINT) AS rows_checked, CAST(sum(col_invld_cnt) AS BIGINT) AS rows_invalid,
       100 * sum(col_invld_cnt) / sum(col_tot_cnt) AS invalid_pct
FROM labelled
GROUP BY ALL
