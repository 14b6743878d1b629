WITH usable AS (SELECT * FROM $owner_items)
SELECT *
FROM (
    SELECT *,
           EXISTS (FROM usable WHERE domain = upper(data_dmn)) AS digest_covered,
           EXISTS (FROM usable WHERE domain = data_dmn) AS rate_covered,
           EXISTS (FROM usable WHERE table_name = src_tbl AND threshold IS NOT NULL) AS volume_covered
    FROM (SELECT src_tbl, data_dmn, count(DISTINCT rule_id) AS active_rules FROM $active_catalog_rows GROUP BY ALL)
)
WHERE NOT (digest_covered AND rate_covered AND volume_covered)
