WITH owners AS (
    SELECT *, count(*) AS copies,
           list_distinct([trim(item, ' ') FOR item IN string_split(coalesce(tech_owner_email, ''), ',')
                          IF trim(item, ' ') <> '']) AS items
    FROM $owner_thresholds
    GROUP BY ALL
)
SELECT domain, table_name, tech_owner_email, table_threshold, copies, threshold, len(items) AS addresses,
       len([item FOR item IN items
            IF item LIKE '% %' OR item LIKE '%;%' OR item LIKE '%@%@%' OR item NOT LIKE '_%@_%']) AS bad_addresses,
       coalesce(domain IN (SELECT upper(data_dmn) FROM $active_catalog_rows), false) AS reaches_digest,
       coalesce(domain IN (SELECT data_dmn FROM rule_catalog), false) AS reaches_rate,
       coalesce(table_name IN (SELECT src_tbl FROM $active_catalog_rows), false) AS reaches_volume
FROM owners
