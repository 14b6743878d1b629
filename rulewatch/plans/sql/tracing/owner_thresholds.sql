SELECT * EXCLUDE (bare), CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS BIGINT) END AS threshold
FROM (SELECT *, trim(replace(table_threshold, '''', ''), ' ') AS bare FROM data_owners)
