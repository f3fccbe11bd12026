-- Ten unshipped purchases of highest revenue for one market segment.
WITH revenue AS (
    SELECT l_orderkey,
           CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue,
           o_orderdate,
           o_shippriority
    FROM shoppers
    JOIN purchases ON c_custkey = o_custkey
    JOIN purchase_lines ON l_orderkey = o_orderkey
    WHERE c_mktsegment = 'BUILDING'
      AND o_orderdate < DATE '1999-03-15'
      AND l_shipdate > DATE '1999-03-15'
    GROUP BY l_orderkey, o_orderdate, o_shippriority
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, o_orderdate, l_orderkey) AS INT) AS rank,
           l_orderkey, revenue, o_orderdate, o_shippriority
    FROM revenue
)
SELECT rank, l_orderkey, revenue, o_orderdate, o_shippriority
FROM ranked
WHERE rank <= 10  -- top-k
ORDER BY rank
