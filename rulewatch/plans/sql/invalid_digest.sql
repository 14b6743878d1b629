SELECT domain,
       row_number() OVER (
           PARTITION BY domain
           ORDER BY invalid_percent DESC, rule_id, rule_run_date, table_name, column_name, dq_pillar,
                    rule_description, total_count, invalid_count
       ) AS severity_rank,
       * EXCLUDE (domain)
FROM $active_domain_findings
