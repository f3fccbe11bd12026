-- Late-received lines of two ship modes split into high and low order priority.
SELECT l_shipmode,
       CAST(SUM(CASE WHEN o_orderpriority IN ('1-CRITICAL', '2-HIGH') THEN 1 ELSE 0 END) AS BIGINT) AS high_line_count,
       CAST(SUM(CASE WHEN o_orderpriority IN ('1-CRITICAL', '2-HIGH') THEN 0 ELSE 1 END) AS BIGINT) AS low_line_count
FROM purchases
JOIN purchase_lines ON o_orderkey = l_orderkey
WHERE l_shipmode IN ('MAIL', 'SHIP')
  AND l_commitdate < l_receiptdate
  AND l_shipdate < l_commitdate
  AND l_receiptdate >= DATE '1998-01-01'
  AND l_receiptdate < DATE '1999-01-01'
GROUP BY l_shipmode
ORDER BY l_shipmode
