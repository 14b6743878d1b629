SELECT table_name, domain, tech_owner_email, threshold, week_diff, quarter_diff
FROM $table_owner_pairs
WHERE threshold < week_diff AND threshold < quarter_diff
