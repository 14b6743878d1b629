SELECT * FROM rule_catalog WHERE upper(data_dmn) = 'BILLING'
