SELECT * EXCLUDE (spikes_only) FROM $rate_sums_of_any_day WHERE run_date = '2000-03-14' AND spikes_only
