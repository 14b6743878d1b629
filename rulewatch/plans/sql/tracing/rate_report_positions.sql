SELECT run_date, db_name, table_name, domain,
       row_number() OVER (ORDER BY run_date, db_name NULLS FIRST, table_name NULLS FIRST, domain NULLS FIRST) AS position
FROM $rate_trend_report
