WITH counted AS (
    SELECT *, CASE WHEN change_type = 'U'
                   THEN [db_name, src_tbl, src_col, dq_pillar, meas_rule_desc, data_dmn, is_active_flg] END AS entry
    FROM catalog_changes
    WHERE rule_id IS NOT NULL AND change_type IN ('U', 'D')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY rule_id, changed_at)
),
effective AS (
    SELECT * FROM counted QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY rule_id ORDER BY changed_at)
)
SELECT rule_id, count(entry) OVER in_order AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to,
       db_name, src_tbl, src_col, dq_pillar, meas_rule_desc, data_dmn, is_active_flg
FROM effective
WINDOW in_order AS (PARTITION BY rule_id ORDER BY changed_at)
QUALIFY change_type = 'U'
