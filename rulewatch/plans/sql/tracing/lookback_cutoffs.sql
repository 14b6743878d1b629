SELECT *, CAST(run_date - INTERVAL 3 MONTH AS DATE) AS cutoff FROM $run_dates
