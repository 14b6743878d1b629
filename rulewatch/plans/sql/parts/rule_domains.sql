SELECT DISTINCT rule_id, upper(data_dmn) AS domain FROM rule_catalog WHERE data_dmn IS NOT NULL
