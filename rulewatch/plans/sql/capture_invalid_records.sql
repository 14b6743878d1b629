SELECT l_orderkey, l_linenumber, ship_date,
       array_to_string([rule FOR rule IN range(1, 7) IF fails[rule]], ',') AS failed_rules
FROM $checked_order_lines
WHERE list_contains(fails, true)
