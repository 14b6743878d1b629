-- The rate messages without their bodies.
SELECT domain AS alert_key, count(*) AS row_count, to_header,
       '<DEV> Spike Alert - ' || domain || ' - 14 March 2000' AS subject
FROM $rate_spike_report JOIN $domain_recipients USING (domain)
GROUP BY ALL
