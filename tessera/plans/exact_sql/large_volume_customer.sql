-- Top 100 purchases whose lines total more than 300 units.
WITH big AS (
    SELECT l_orderkey AS b_orderkey, SUM(l_quantity) AS sum_qty
    FROM purchase_lines
    GROUP BY l_orderkey
    HAVING SUM(l_quantity) > 300
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY o_totalprice DESC, o_orderdate, o_orderkey) AS INT) AS rank,
           c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice,
           CAST(sum_qty AS DECIMAL(25, 2)) AS sum_qty
    FROM purchases
    JOIN big ON o_orderkey = b_orderkey
    JOIN shoppers ON c_custkey = o_custkey
)
SELECT rank, c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, sum_qty
FROM ranked
WHERE rank <= 100  -- top-k
ORDER BY rank
