WITH cells AS (
    SELECT domain, severity_rank,
           [rule_id::TEXT, rule_run_date, table_name, column_name, dq_pillar, rule_description, total_count::TEXT,
            invalid_count::TEXT, invalid_percent::TEXT::DECIMAL(38, 30)::DECIMAL(38, 2)::TEXT] AS texts
    FROM $invalid_digest
)
SELECT domain, count(*) AS row_count,
       string_agg(
           '<tr><td>' || array_to_string([
               coalesce(cell, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                                 .replace('"', '&quot;').replace('''', '&#x27;')
               FOR cell IN texts
           ], '</td><td>') || '</td></tr>',
           '' ORDER BY severity_rank
       ) AS rows_html
FROM cells
GROUP BY domain
