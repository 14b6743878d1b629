SELECT *
FROM (
    SELECT rule_id,
           unnest(CASE WHEN rule_id IS NULL THEN ['null_id'] ELSE [
               CASE WHEN count(*) > 1 THEN 'repeated' END,
               CASE WHEN count(DISTINCT [db_name, src_tbl, data_dmn]) > 1 THEN 'conflicting_table' END,
               CASE WHEN bool_or(coalesce(is_active_flg, '') NOT IN ('Y', 'N')) THEN 'bad_flag' END,
               CASE WHEN bool_or(trim(coalesce(src_tbl, ''), ' ') = '') THEN 'no_table' END,
               CASE WHEN bool_or(trim(coalesce(data_dmn, ''), ' ') = '') THEN 'no_domain' END,
               CASE WHEN bool_or((data_dmn LIKE ' %' OR data_dmn LIKE '% ') AND trim(data_dmn, ' ') <> '')
                    THEN 'padded_domain' END
           ] END) AS problem,
           count(*) AS catalog_rows
    FROM rule_catalog
    GROUP BY rule_id
)
WHERE problem IS NOT NULL
