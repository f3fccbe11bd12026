-- Shoppers per number of purchases, ignoring purchases with a given comment.
-- Purchases are counted per shopper before the join, so a shopper with many
-- purchases is one row of the join, not a hot key.
SELECT c_count, COUNT(*) AS custdist
FROM (
    SELECT c_custkey, COALESCE(n, 0) AS c_count
    FROM shoppers
    LEFT OUTER JOIN (
        SELECT o_custkey, COUNT(*) AS n
        FROM purchases
        WHERE o_comment NOT LIKE '%express%returns%'
        GROUP BY o_custkey
    ) counted ON c_custkey = o_custkey
) c_orders
GROUP BY c_count
ORDER BY custdist DESC, c_count DESC
