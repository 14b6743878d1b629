SELECT * FROM rule_catalog WHERE is_active_flg = 'Y'
