SELECT *, strftime(run_date, '%d %B %Y') AS label FROM $run_dates
