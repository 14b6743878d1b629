SELECT *, strftime(run_date, '%Y-%m-%d') AS label FROM $run_dates
