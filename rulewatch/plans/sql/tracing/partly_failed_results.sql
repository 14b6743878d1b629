SELECT * EXCLUDE (pct, partly_failed) FROM $dated_results WHERE partly_failed
