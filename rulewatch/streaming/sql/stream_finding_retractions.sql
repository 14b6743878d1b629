SELECT DISTINCT correction_id, pct AS reported_pct, rule_id, rule_run_dt, change_type, corrected_at
FROM $dated_results JOIN result_corrections AS corrections USING (rule_id, rule_run_dt)
WHERE partly_failed
  AND (change_type = 'D' OR change_type = 'U' AND corrections.col_invld_pct = 0)
  AND corrected_at BETWEEN rule_run_dt AND rule_run_dt + INTERVAL 72 HOUR
