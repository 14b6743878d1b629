SELECT l_orderkey, l_linenumber, CAST(l_shipdate AS DATE) AS ship_date,
       [l_quantity > 40 AND NOT isnan(l_quantity),
        l_discount > 0.075 AND NOT isnan(l_discount),
        l_returnflag = 'R',
        l_tax = 0,
        count(*) OVER (PARTITION BY l_orderkey, l_linenumber) > 1,
        o_orderkey IS NULL OR l_shipdate < o_orderdate] AS fails
FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
