-- Revenue of purchases served by makers of the shopper's own country, per country of one zone.
SELECT n_name, CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue
FROM shoppers
JOIN purchases ON c_custkey = o_custkey
JOIN purchase_lines ON l_orderkey = o_orderkey
JOIN makers ON l_suppkey = s_suppkey AND c_nationkey = s_nationkey
JOIN countries ON s_nationkey = n_nationkey
JOIN zones ON n_regionkey = r_regionkey
WHERE r_name = 'EASTWOLD'
  AND o_orderdate >= DATE '1998-01-01'
  AND o_orderdate < DATE '1999-01-01'
GROUP BY n_name
ORDER BY revenue DESC
