-- Makers of one country holding surplus stock of goods with a given name prefix.
WITH shipped AS (
    SELECT l_partkey AS q_partkey, l_suppkey AS q_suppkey, SUM(l_quantity) AS qty
    FROM purchase_lines
    WHERE l_shipdate >= DATE '1998-01-01'
      AND l_shipdate < DATE '1999-01-01'
    GROUP BY l_partkey, l_suppkey
),
surplus AS (
    SELECT ps_suppkey
    FROM offers
    JOIN shipped ON q_partkey = ps_partkey AND q_suppkey = ps_suppkey
    WHERE ps_partkey IN (SELECT p_partkey FROM goods WHERE p_name LIKE 'coral%')
      AND ps_availqty > 0.5 * qty
),
found AS (
    SELECT s_name, s_address
    FROM makers
    JOIN countries ON s_nationkey = n_nationkey
    WHERE n_name = 'CASSOVA'
      AND s_suppkey IN (SELECT ps_suppkey FROM surplus)
)
SELECT
    CAST(ROW_NUMBER() OVER (ORDER BY s_name, s_address) AS INT) AS rank, -- rank
    s_name, s_address
FROM found
ORDER BY rank -- rank
