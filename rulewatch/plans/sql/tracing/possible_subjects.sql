SELECT rule_id,
       '<DEV> DQ Invalid Records - 14 March 2000 - ' || upper(data_dmn) AS digest_subject,
       '<DEV> Spike Alert - ' || data_dmn || ' - 14 March 2000' AS rate_subject,
       '<DEV> Spike Alert - ' || src_tbl || ' - 14 March 2000' AS volume_subject
FROM rule_catalog
