-- Average yearly revenue of lines below a fifth of their good's average quantity.
-- The comparison quantity < 0.2 * sum / count is made exactly as 5 * quantity * count < sum.
WITH chosen AS (
    SELECT p_partkey FROM goods
    WHERE p_brand = 'Brand#23' AND p_container = 'MED BOX'
),
per_good AS (
    SELECT l_partkey AS g_partkey, SUM(l_quantity) AS g_sum, COUNT(l_quantity) AS g_cnt
    FROM purchase_lines
    WHERE l_partkey IN (SELECT p_partkey FROM chosen)
    GROUP BY l_partkey
)
SELECT CAST(SUM(l_extendedprice) AS DOUBLE) / 7.0 AS avg_yearly
FROM purchase_lines
JOIN chosen ON p_partkey = l_partkey
JOIN per_good ON g_partkey = l_partkey
WHERE l_quantity * g_cnt * 5 < g_sum
