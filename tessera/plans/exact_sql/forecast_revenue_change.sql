-- Revenue from discounts in a range on small-quantity lines of one year.
SELECT CAST(SUM(l_extendedprice * l_discount) AS DOUBLE) AS revenue
FROM purchase_lines
WHERE l_shipdate >= DATE '1998-01-01'
  AND l_shipdate < DATE '1999-01-01'
  AND l_discount BETWEEN 0.05 AND 0.07
  AND l_quantity < 24
