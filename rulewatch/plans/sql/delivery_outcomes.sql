WITH deliveries AS (
    SELECT job, as_of, count(*) AS tries, count(*) FILTER (outcome = 'sent') AS successes,
           first(outcome ORDER BY attempted_at, attempt_id) IS NOT DISTINCT FROM 'sent' AS at_once
    FROM delivery_log
    GROUP BY job, as_of, alert_key, recipient
)
SELECT job, as_of, CAST(sum(tries) AS BIGINT) AS attempts, count(*) AS deliveries,
       count(*) FILTER (at_once) AS sent_first_try,
       count(*) FILTER (successes > 0 AND NOT at_once) AS sent_after_retry,
       count(*) FILTER (successes = 0) AS never_sent,
       count(*) FILTER (successes > 1) AS sent_twice
FROM deliveries
GROUP BY ALL
