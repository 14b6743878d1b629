SELECT domain, row_count, to_header FROM $finding_counts LEFT JOIN $domain_recipients USING (domain)
