WITH split AS (
    SELECT line_id,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
               ->> ['rule_id', 'rule_run_dt', 'col_tot_cnt', 'col_invld_cnt', 'col_invld_pct'] AS f
    FROM result_feed WHERE line_format = 'json'
),
judged AS (
    SELECT *,
           CASE WHEN f IS NULL THEN 'malformed'
                WHEN (regexp_full_match(f[1], '[0-9]{1,18}') AND f[2] NOT LIKE '0000%'
                      AND strftime(try_strptime(f[2], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[2]) IS NOT TRUE
                THEN 'bad_key'
                WHEN NOT regexp_full_match(f[3], '[0-9]{1,18}') OR NOT regexp_full_match(f[4], '[0-9]{1,18}')
                THEN 'bad_count'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS good
    FROM split
)
SELECT line_id, status, CAST(good[1] AS BIGINT) AS rule_id, CAST(good[2] AS TIMESTAMP) AS rule_run_dt,
       CAST(good[3] AS BIGINT) AS col_tot_cnt, CAST(good[4] AS BIGINT) AS col_invld_cnt,
       CASE WHEN regexp_full_match(good[5], '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(good[5] AS DOUBLE))
            THEN CAST(good[5] AS DOUBLE) END AS col_invld_pct
FROM judged
