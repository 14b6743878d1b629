-- Halves are rounded away from zero in whole numbers, since a double cannot hold such a tie.
SELECT table_name, today_total_count,
       sign(week_sum) * ((200 * abs(week_sum) + week_pairs) // (2 * week_pairs)) / 100 AS last_week_avg,
       sign(week_growth) * ((200 * abs(week_growth) + week_pairs) // (2 * week_pairs)) / 100 AS week_diff,
       sign(quarter_sum) * ((200 * abs(quarter_sum) + quarter_pairs) // (2 * quarter_pairs)) / 100 AS last_3_months_avg,
       sign(quarter_growth) * ((200 * abs(quarter_growth) + quarter_pairs) // (2 * quarter_pairs)) / 100 AS quarter_diff
FROM $volume_fractions
