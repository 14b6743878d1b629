WITH cases AS (
    SELECT rule_id, run_date, verdict = 'incident' AS incident FROM run_reviews
    WHERE verdict IN ('incident', 'benign')
    QUALIFY row_number() OVER (PARTITION BY rule_id, run_date ORDER BY reviewed_at DESC, review_id DESC) = 1
),
flags AS (
    SELECT 'digest' AS job, rule_id, run_date, domain, true AS flagged FROM $all_findings
    UNION
    SELECT 'rate', rule_id, run_date, domain, true
    FROM $replayed_distances JOIN $rule_domains USING (rule_id) WHERE round(distance, 6) > 50
)
SELECT job, domain,
       count(*) FILTER (incident AND flagged) AS caught, count(*) FILTER (incident AND flagged IS NULL) AS missed,
       count(*) FILTER (NOT incident AND flagged) AS false_alarms,
       count(*) FILTER (NOT incident AND flagged IS NULL) AS rightly_quiet,
       100 * caught / nullif(caught + false_alarms, 0) AS precision_pct,
       100 * caught / nullif(caught + missed, 0) AS recall_pct
FROM (SELECT *, unnest(['digest', 'rate']) AS job FROM cases JOIN $rule_domains USING (rule_id))
LEFT JOIN flags USING (job, rule_id, run_date, domain)
GROUP BY job, domain
