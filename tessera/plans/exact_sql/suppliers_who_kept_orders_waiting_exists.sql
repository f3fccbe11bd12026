-- Same result as suppliers_who_kept_orders_waiting.sql, written with correlated
-- EXISTS / NOT EXISTS over other lines of the purchase (the textbook form).
WITH counted AS (
    SELECT s_name, COUNT(*) AS numwait
    FROM makers, purchase_lines l1, purchases, countries
    WHERE s_suppkey = l1.l_suppkey
      AND o_orderkey = l1.l_orderkey
      AND o_orderstatus = 'F'
      AND l1.l_receiptdate > l1.l_commitdate
      AND EXISTS (SELECT 1 FROM purchase_lines l2
                  WHERE l2.l_orderkey = l1.l_orderkey AND l2.l_suppkey <> l1.l_suppkey)
      AND NOT EXISTS (SELECT 1 FROM purchase_lines l3
                      WHERE l3.l_orderkey = l1.l_orderkey AND l3.l_suppkey <> l1.l_suppkey
                        AND l3.l_receiptdate > l3.l_commitdate)
      AND s_nationkey = n_nationkey
      AND n_name = 'PELLORIA'
    GROUP BY s_name
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY numwait DESC, s_name) AS INT) AS rank, s_name, numwait
    FROM counted
)
SELECT rank, s_name, numwait FROM ranked
WHERE rank <= 100  -- top-k
ORDER BY rank
