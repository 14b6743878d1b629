SELECT * FROM $displayed_runs SEMI JOIN $active_domains USING (domain)
WHERE invalid_percent > 0 AND invalid_percent < 100 AND total_count <> 0
