-- Top 20 shoppers by revenue of returned lines in one quarter.
WITH revenue AS (
    SELECT c_custkey, c_name,
           CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue,
           c_acctbal, n_name, c_address, c_phone, c_comment
    FROM shoppers
    JOIN purchases ON c_custkey = o_custkey
    JOIN purchase_lines ON l_orderkey = o_orderkey
    JOIN countries ON c_nationkey = n_nationkey
    WHERE o_orderdate >= DATE '1999-10-01'
      AND o_orderdate < DATE '2000-01-01'
      AND l_returnflag = 'R'
    GROUP BY c_custkey, c_name, c_acctbal, c_phone, n_name, c_address, c_comment
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, c_custkey) AS INT) AS rank,
           c_custkey, c_name, revenue, c_acctbal, n_name, c_address, c_phone, c_comment
    FROM revenue
)
SELECT rank, c_custkey, c_name, revenue, c_acctbal, n_name, c_address, c_phone, c_comment
FROM ranked
WHERE rank <= 20  -- top-k
ORDER BY rank
