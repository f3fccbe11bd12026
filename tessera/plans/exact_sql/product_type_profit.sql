-- Profit on goods whose name holds one colour word, by maker country and year.
SELECT nation, o_year, CAST(SUM(amount) AS DOUBLE) AS sum_profit
FROM (
    SELECT n_name AS nation,
           CAST(EXTRACT(YEAR FROM o_orderdate) AS INT) AS o_year,
           l_extendedprice * (1 - l_discount) - ps_supplycost * l_quantity AS amount
    FROM purchase_lines
    JOIN goods ON p_partkey = l_partkey
    JOIN offers ON ps_suppkey = l_suppkey AND ps_partkey = l_partkey
    JOIN makers ON s_suppkey = l_suppkey
    JOIN purchases ON o_orderkey = l_orderkey
    JOIN countries ON s_nationkey = n_nationkey
    WHERE p_name LIKE '%coral%'
) profit
GROUP BY nation, o_year
ORDER BY nation, o_year DESC
