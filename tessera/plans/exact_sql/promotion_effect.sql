-- Percentage of one month's revenue that came from promotional goods.
SELECT CAST(100 AS DOUBLE)
           * CAST(COALESCE(SUM(CASE WHEN p_type LIKE 'PROMO%' THEN l_extendedprice * (1 - l_discount) ELSE 0 END), 0) AS DOUBLE)
           / NULLIF(CAST(SUM(l_extendedprice * (1 - l_discount)) AS DOUBLE), 0) AS promo_revenue
FROM purchase_lines
JOIN goods ON l_partkey = p_partkey
WHERE l_shipdate >= DATE '1998-09-01'
  AND l_shipdate < DATE '1998-10-01'
