SELECT domain AS alert_key,
       CASE WHEN domain IS NULL THEN 'no_key'
            WHEN row_count IS NULL THEN 'no_findings'
            WHEN recipient_count > 0 THEN 'ready'
            ELSE 'no_owner' END AS status,
       coalesce(row_count, 0) AS row_count, coalesce(recipient_count, 0) AS recipient_count
FROM $active_domains LEFT JOIN $finding_counts USING (domain) LEFT JOIN $domain_recipients USING (domain)
