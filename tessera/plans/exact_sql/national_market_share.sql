-- Market share of one country's makers for one good type within one zone, by year.
SELECT o_year,
       CAST(COALESCE(SUM(CASE WHEN nation = 'ISTRELLA' THEN volume ELSE 0 END), 0) AS DOUBLE)
           / NULLIF(CAST(SUM(volume) AS DOUBLE), 0) AS mkt_share
FROM (
    SELECT CAST(EXTRACT(YEAR FROM o_orderdate) AS INT) AS o_year,
           l_extendedprice * (1 - l_discount) AS volume,
           n2.n_name AS nation
    FROM purchase_lines
    JOIN goods ON p_partkey = l_partkey
    JOIN makers ON s_suppkey = l_suppkey
    JOIN purchases ON l_orderkey = o_orderkey
    JOIN shoppers ON o_custkey = c_custkey
    JOIN countries n1 ON c_nationkey = n1.n_nationkey
    JOIN zones ON n1.n_regionkey = r_regionkey
    JOIN countries n2 ON s_nationkey = n2.n_nationkey
    WHERE r_name = 'SUNDERLAND'
      AND o_orderdate BETWEEN DATE '1997-01-01' AND DATE '1998-12-31'
      AND p_type = 'PETITE MATTE IRON'
) all_nations
GROUP BY o_year
ORDER BY o_year
