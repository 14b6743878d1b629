WITH RECURSIVE passes AS (
    SELECT rule_id, count(*) AS runs, avg(pct) AS plain_avg, list(pct) AS kept
    FROM $measured_results
    WHERE run_date BETWEEN '1999-09-01' AND '2000-02-29'
    GROUP BY rule_id
    UNION ALL
    SELECT rule_id, runs, plain_avg, [pct FOR pct IN kept IF abs(pct - mean) <= reach] AS fewer
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes)
    WHERE len(fewer) < len(kept)
)
SELECT rule_id, runs, plain_avg, len(kept) AS kept_runs, list_avg(kept) AS clipped_avg,
       CASE WHEN list_stddev_pop(kept) < 0.000001 THEN 0 ELSE list_stddev_pop(kept) END AS clipped_stddev
FROM passes
QUALIFY len(kept) = min(len(kept)) OVER (PARTITION BY rule_id)
