WITH winners AS (
    SELECT * FROM catalog_changes
    WHERE rule_id IS NOT NULL AND change_type IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM rule_catalog ANTI JOIN winners USING (rule_id)
UNION ALL
SELECT rule_id, db_name, src_tbl, src_col, dq_pillar, meas_rule_desc, data_dmn, is_active_flg,
       CASE WHEN rule_id IN (SELECT rule_id FROM rule_catalog) THEN 'updated' ELSE 'inserted' END
FROM winners
WHERE change_type = 'U'
