SELECT run_date + 1 AS as_of, domain AS alert_key, count(*) AS row_count, to_header,
       '<DEV> DQ Invalid Records - ' || strftime(run_date + 1, '%d %B %Y') || ' - ' || domain AS subject
FROM $all_findings JOIN $domain_recipients USING (domain)
WHERE run_date + 1 BETWEEN '2000-03-08' AND '2000-03-14'
GROUP BY ALL
