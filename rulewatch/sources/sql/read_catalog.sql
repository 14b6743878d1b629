SELECT rule_id, db_name, src_tbl, src_col, dq_pillar, meas_rule_desc, data_dmn, is_active_flg FROM rule_catalog
