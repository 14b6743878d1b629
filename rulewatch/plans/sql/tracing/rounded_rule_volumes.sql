SELECT rule_id, sign(sum(week)) * ((200 * abs(sum(week)) + count(week)) // (2 * count(week))) / 100 AS last_week_avg
FROM (
    SELECT *, CASE WHEN run_date BETWEEN '2000-03-05' AND '2000-03-11' THEN col_tot_cnt END AS week FROM $dated_results
)
GROUP BY rule_id
HAVING bool_or(run_date = '2000-03-13')
