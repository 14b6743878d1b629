SELECT run_date, count(*) AS runs FROM $dated_results GROUP BY run_date
