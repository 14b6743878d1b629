SELECT db_name, table_name, domain, invalid_percent,
       row_number() OVER (PARTITION BY domain ORDER BY invalid_percent DESC, db_name, table_name) AS severity_rank,
       count(*) OVER (PARTITION BY domain) AS row_count
FROM $rate_spike_report
