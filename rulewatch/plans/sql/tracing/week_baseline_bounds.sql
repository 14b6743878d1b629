SELECT *, run_date - CAST(dayofweek(run_date) AS INTEGER) - 7 AS first_day, first_day + 6 AS last_day FROM $run_dates
