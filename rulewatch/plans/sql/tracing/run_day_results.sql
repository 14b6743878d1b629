SELECT * FROM $read_results WHERE run_date = '2000-03-13'
