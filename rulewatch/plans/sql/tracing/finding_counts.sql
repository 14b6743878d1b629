SELECT domain, count(*) AS row_count FROM $active_domain_findings GROUP BY domain
