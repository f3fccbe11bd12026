-- Distinct makers offering goods of given sizes, leaving out one brand, one type and complained-about makers.
SELECT p_brand, p_type, p_size, COUNT(DISTINCT ps_suppkey) AS supplier_cnt
FROM offers
JOIN goods ON p_partkey = ps_partkey
WHERE p_brand <> 'Brand#45'
  AND p_type NOT LIKE 'MIDSIZE ROUGHED%'
  AND p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
  AND NOT EXISTS (
      SELECT 1 FROM makers
      WHERE s_suppkey = ps_suppkey AND s_comment LIKE '%Patron%Complaints%'
  )
GROUP BY p_brand, p_type, p_size
ORDER BY supplier_cnt DESC, p_brand, p_type, p_size
