SELECT * FROM $read_results WHERE run_date > '1999-12-14'
