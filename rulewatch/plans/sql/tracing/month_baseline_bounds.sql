SELECT *, CAST(date_trunc('month', run_date) - INTERVAL 3 MONTH AS DATE) AS first_day,
       CAST(date_trunc('month', run_date) AS DATE) - 1 AS last_day
FROM $run_dates
