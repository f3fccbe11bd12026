-- Cheapest offers in one zone for goods of one size and material, top 100.
WITH zone_offers AS (
    SELECT ps_partkey, ps_supplycost, s_acctbal, s_name, n_name, s_address, s_phone, s_comment
    FROM offers
    JOIN makers ON s_suppkey = ps_suppkey
    JOIN countries ON s_nationkey = n_nationkey
    JOIN zones ON n_regionkey = r_regionkey
    WHERE r_name = 'WESTFALLOW'
),
picked AS (
    SELECT p_partkey, p_mfgr, ps_supplycost, s_acctbal, s_name, n_name, s_address, s_phone, s_comment,
           MIN(ps_supplycost) OVER (PARTITION BY p_partkey) AS min_cost
    FROM goods
    JOIN zone_offers ON ps_partkey = p_partkey
    WHERE p_size = 15 AND p_type LIKE '%ZINC'
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY s_acctbal DESC, n_name, s_name, p_partkey) AS INT) AS rank,
           s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
    FROM picked
    WHERE ps_supplycost = min_cost
)
SELECT rank, s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM ranked
WHERE rank <= 100  -- top-k
ORDER BY rank
