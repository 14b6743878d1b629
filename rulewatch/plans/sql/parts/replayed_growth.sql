WITH matched AS (
    SELECT rule_id, src_tbl, run_date, count(*) AS copies, count(col_tot_cnt) AS counted,
           sum(col_tot_cnt) AS total, max(col_tot_cnt) AS largest
    FROM $dated_results JOIN $active_catalog_rows USING (rule_id)
    GROUP BY ALL
),
pairs AS (
    SELECT today.run_date, history.src_tbl AS table_name, today.largest,
           history.counted * today.copies AS counted, history.total * today.copies AS total,
           today.run_date - history.run_date - dayofweek(today.run_date + 1) BETWEEN 0 AND 6 AS in_week,
           history.run_date < date_trunc('month', today.run_date + 1) AS in_quarter
    FROM matched AS today JOIN matched AS history USING (rule_id)
    WHERE history.run_date > today.run_date + 1 - INTERVAL 3 MONTH
),
fractions AS (
    SELECT run_date, table_name,
           greatest(sum(counted) FILTER (in_week), 1) AS week_pairs,
           greatest(sum(counted) FILTER (in_quarter), 1) AS quarter_pairs,
           max(largest) * week_pairs - coalesce(sum(total) FILTER (in_week), 0) AS week,
           max(largest) * quarter_pairs - coalesce(sum(total) FILTER (in_quarter), 0) AS quarter
    FROM pairs
    GROUP BY run_date, table_name
)
SELECT run_date, table_name,
       sign(week) * ((200 * abs(week) + week_pairs) // (2 * week_pairs)) / 100 AS week_diff,
       sign(quarter) * ((200 * abs(quarter) + quarter_pairs) // (2 * quarter_pairs)) / 100 AS quarter_diff
FROM fractions
