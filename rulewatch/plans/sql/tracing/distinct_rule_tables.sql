SELECT DISTINCT rule_id, db_name, src_tbl, data_dmn FROM rule_catalog
