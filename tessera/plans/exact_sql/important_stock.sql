-- Goods whose stock value with one country's makers exceeds a small share of that country's total.
WITH stock AS (
    SELECT ps_partkey, ps_supplycost * ps_availqty AS value
    FROM offers
    JOIN makers ON ps_suppkey = s_suppkey
    JOIN countries ON s_nationkey = n_nationkey
    WHERE n_name = 'OSTHAVEN'
),
per_good AS (
    SELECT ps_partkey, SUM(value) AS value
    FROM stock
    GROUP BY ps_partkey
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC, ps_partkey) AS INT) AS rank,
       ps_partkey,
       CAST(value AS DOUBLE) AS value
FROM per_good
WHERE value > (SELECT SUM(value) * 0.0001 FROM stock)
ORDER BY rank
