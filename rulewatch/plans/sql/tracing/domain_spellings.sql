SELECT DISTINCT data_dmn, upper(data_dmn) AS domain FROM rule_catalog
