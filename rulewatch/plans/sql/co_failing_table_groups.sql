WITH RECURSIVE tables AS (
    SELECT db_name, src_tbl, list(DISTINCT run_date) AS days
    FROM $measured_results JOIN rule_catalog USING (rule_id)
    WHERE pct > 50
    GROUP BY ALL
),
links AS (
    SELECT db_name, a.src_tbl, b.src_tbl AS other, len(list_intersect(a.days, b.days)) AS shared
    FROM tables AS a JOIN tables AS b USING (db_name)
    WHERE a.src_tbl <> b.src_tbl AND shared >= 3 AND 4 * shared >= len(a.days) + len(b.days) - shared
),
reach AS (
    SELECT db_name, src_tbl, other FROM links
    UNION
    SELECT reach.db_name, reach.src_tbl, links.other
    FROM reach JOIN links ON reach.db_name = links.db_name AND reach.other = links.src_tbl
)
SELECT db_name, src_tbl, len(days) AS bad_days, min(other) AS group_table, count(*) AS group_size
FROM reach JOIN tables USING (db_name, src_tbl)
GROUP BY ALL
