SELECT run_date, db_name, src_tbl AS table_name, data_dmn AS domain,
       count(*) AS spike_runs, max(distance) AS largest_distance
FROM $replayed_distances LEFT JOIN $distinct_rule_tables USING (rule_id)
WHERE round(distance, 6) > 50
GROUP BY ALL
