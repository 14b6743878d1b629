WITH winners AS (
    SELECT * FROM result_corrections
    WHERE rule_id IS NOT NULL AND rule_run_dt IS NOT NULL AND change_type IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY rule_id, rule_run_dt ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM rule_results ANTI JOIN winners USING (rule_id, rule_run_dt)
UNION ALL
SELECT rule_id, rule_run_dt, col_tot_cnt, col_invld_cnt, col_invld_pct, corrected_at,
       CASE WHEN EXISTS (FROM rule_results AS r WHERE r.rule_id = w.rule_id AND r.rule_run_dt = w.rule_run_dt)
            THEN 'updated' ELSE 'inserted' END
FROM winners AS w
WHERE change_type = 'U'
