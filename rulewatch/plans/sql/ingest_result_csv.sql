WITH split AS (
    SELECT line_id, [trim(item, ' ') FOR item IN string_split(raw_line, ',')] AS f
    FROM result_feed WHERE line_format = 'csv'
),
judged AS (
    SELECT *,
           CASE WHEN f IS NULL OR len(f) <> 5 THEN 'malformed'
                WHEN f = ['rule_id', 'rule_run_dt', 'col_tot_cnt', 'col_invld_cnt', 'col_invld_pct'] THEN 'header'
                WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') OR f[2] LIKE '0000%'
                  OR strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2]
                THEN 'bad_key'
                WHEN NOT (regexp_full_match(f[3], '[0-9]{0,18}') AND regexp_full_match(f[4], '[0-9]{0,18}'))
                THEN 'bad_count'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS good
    FROM split
)
SELECT line_id, status, CAST(good[1] AS BIGINT) AS rule_id, CAST(good[2] AS TIMESTAMP) AS rule_run_dt,
       TRY_CAST(good[3] AS BIGINT) AS col_tot_cnt, TRY_CAST(good[4] AS BIGINT) AS col_invld_cnt,
       CASE WHEN regexp_full_match(good[5], '-?[0-9]+(\.[0-9]+)?') THEN CAST(good[5] AS DOUBLE) END AS col_invld_pct
FROM judged
