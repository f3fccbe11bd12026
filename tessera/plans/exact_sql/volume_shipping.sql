-- Value shipped between two countries in both directions, by year.
SELECT supp_nation, cust_nation, l_year, CAST(SUM(volume) AS DOUBLE) AS revenue
FROM (
    SELECT n1.n_name AS supp_nation,
           n2.n_name AS cust_nation,
           CAST(EXTRACT(YEAR FROM l_shipdate) AS INT) AS l_year,
           l_extendedprice * (1 - l_discount) AS volume
    FROM purchase_lines
    JOIN makers ON s_suppkey = l_suppkey
    JOIN purchases ON o_orderkey = l_orderkey
    JOIN shoppers ON c_custkey = o_custkey
    JOIN countries n1 ON s_nationkey = n1.n_nationkey
    JOIN countries n2 ON c_nationkey = n2.n_nationkey
    WHERE ((n1.n_name = 'KELDAR' AND n2.n_name = 'LUMARIS')
        OR (n1.n_name = 'LUMARIS' AND n2.n_name = 'KELDAR'))
      AND l_shipdate BETWEEN DATE '1997-01-01' AND DATE '1998-12-31'
) shipping
GROUP BY supp_nation, cust_nation, l_year
ORDER BY supp_nation, cust_nation, l_year
