SELECT domain AS alert_key,
       CASE WHEN domain IS NULL THEN 'no_key' WHEN recipient_count > 0 THEN 'ready' ELSE 'no_owner' END AS status,
       count(*) AS row_count, coalesce(recipient_count, 0) AS recipient_count
FROM $rate_spike_report LEFT JOIN $domain_recipients USING (domain)
GROUP BY ALL
