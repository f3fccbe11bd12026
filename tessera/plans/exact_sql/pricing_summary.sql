-- Pricing summary of shipped lines per return flag and line status.
SELECT l_returnflag,
       l_linestatus,
       CAST(SUM(l_quantity) AS DOUBLE) AS sum_qty,
       CAST(SUM(l_extendedprice) AS DOUBLE) AS sum_base_price,
       CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS sum_disc_price,
       CAST(SUM(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS DOUBLE) AS sum_charge,
       CAST(SUM(l_quantity) AS DOUBLE) / NULLIF(COUNT(l_quantity), 0) AS avg_qty,
       CAST(SUM(l_extendedprice) AS DOUBLE) / NULLIF(COUNT(l_extendedprice), 0) AS avg_price,
       CAST(SUM(l_discount) AS DOUBLE) / NULLIF(COUNT(l_discount), 0) AS avg_disc,
       COUNT(*) AS count_order
FROM purchase_lines
WHERE l_shipdate <= DATE '2001-09-02'
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag, l_linestatus
