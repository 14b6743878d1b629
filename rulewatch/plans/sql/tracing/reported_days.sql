SELECT *, run_date - 1 AS reported_day FROM $run_dates
