WITH RECURSIVE contacts AS (SELECT DISTINCT table_name, recipient FROM $owner_items WHERE table_name IS NOT NULL),
links AS (SELECT DISTINCT a.table_name, b.table_name AS other FROM contacts AS a JOIN contacts AS b USING (recipient)),
reach AS (
    SELECT table_name, table_name AS other FROM data_owners WHERE table_name IS NOT NULL
    UNION
    SELECT reach.table_name, links.other FROM reach JOIN links ON reach.other = links.table_name
)
SELECT reach.table_name, min(other) AS group_table, count(DISTINCT other) AS group_tables,
       count(DISTINCT recipient) AS group_recipients
FROM reach LEFT JOIN contacts ON contacts.table_name = other
GROUP BY ALL
