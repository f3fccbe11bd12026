-- Shoppers in given phone country codes with above-average balance and no purchases.
-- balance > average is compared exactly as balance * count > sum.
WITH cand AS (
    SELECT c_custkey, SUBSTRING(c_phone, 1, 2) AS cntrycode, c_acctbal
    FROM shoppers
    WHERE SUBSTRING(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17')
      AND c_acctbal IS NOT NULL
),
positive AS (
    SELECT SUM(c_acctbal) AS b_sum, COUNT(c_acctbal) AS b_cnt
    FROM cand
    WHERE c_acctbal > 0.00
)
SELECT cntrycode, COUNT(*) AS numcust, CAST(SUM(c_acctbal) AS DECIMAL(25, 2)) AS totacctbal
FROM cand
WHERE c_acctbal * (SELECT b_cnt FROM positive) > (SELECT b_sum FROM positive)
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT o_custkey FROM purchases) buyers WHERE o_custkey = c_custkey)
GROUP BY cntrycode
ORDER BY cntrycode
