WITH versions AS (
    SELECT 'then' AS side, rule_id, rule_run_dt, col_invld_pct, loaded_at FROM rule_results
    UNION ALL
    SELECT 'now', rule_id, rule_run_dt, col_invld_pct, NULL FROM $merge_result_corrections
),
runs AS (
    SELECT side, rule_id, CAST(rule_run_dt AS DATE) AS ran, col_invld_pct AS pct, loaded_at
    FROM versions WHERE isfinite(col_invld_pct) AND rule_run_dt IS NOT NULL
),
days AS (
    SELECT DISTINCT rule_id, ran AS run_date, ran + 1 - CAST(dayofweek(ran + 1) AS INTEGER) AS sunday,
           date_trunc('month', ran + 1) AS first
    FROM runs
),
seen AS (
    SELECT side, rule_id, run_date,
           min(pct) FILTER (ran = run_date) AS low, max(pct) FILTER (ran = run_date) AS high,
           unnest([
               avg(pct) FILTER (ran >= sunday - 7 AND ran < sunday),
               avg(pct) FILTER (ran >= first - INTERVAL 1 MONTH AND ran < first),
               avg(pct) FILTER (ran >= first - INTERVAL 3 MONTH AND ran < first),
               avg(pct) FILTER (ran >= first - INTERVAL 6 MONTH AND ran < first)
           ]) AS baseline
    FROM days JOIN runs USING (rule_id)
    WHERE loaded_at IS NULL OR loaded_at <= run_date + INTERVAL 30 HOUR
    GROUP BY side, rule_id, run_date
),
gaps AS (SELECT *, greatest(abs(low - coalesce(baseline, 0)), abs(high - coalesce(baseline, 0))) AS gap FROM seen),
distances AS (
    SELECT rule_id, run_date,
           max(if(gap < 1e-9, 0, gap)) FILTER (side = 'then') AS distance_then,
           max(if(gap < 1e-9, 0, gap)) FILTER (side = 'now') AS distance_now
    FROM gaps
    GROUP BY ALL
)
SELECT *, if(round(distance_now, 6) > 50, 'missed', 'withdrawn') AS restatement
FROM distances
WHERE coalesce(round(distance_then, 6) > 50, false) <> coalesce(round(distance_now, 6) > 50, false)
