SELECT rule_id, ship_date + INTERVAL 6 HOUR AS rule_run_dt, count(*) AS col_tot_cnt,
       count(*) FILTER (failed) AS col_invld_cnt, 100 * col_invld_cnt / col_tot_cnt AS col_invld_pct
FROM (SELECT ship_date, unnest(range(1, 7)) AS rule_id, unnest(fails) AS failed FROM $checked_order_lines)
GROUP BY rule_id, ship_date
