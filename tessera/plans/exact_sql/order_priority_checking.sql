-- Purchases of one quarter with at least one late line, per order priority.
SELECT o_orderpriority, COUNT(*) AS order_count
FROM purchases
WHERE o_orderdate >= DATE '1999-07-01'
  AND o_orderdate < DATE '1999-10-01'
  AND EXISTS (
      SELECT 1 FROM purchase_lines
      WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate
  )
GROUP BY o_orderpriority
ORDER BY o_orderpriority
