-- Top 100 makers of one country that alone kept finished multi-maker purchases waiting.
-- Both existence tests use, per purchase key, the smallest and largest maker over
-- all lines and over late lines, so lines are read once and never paired.
WITH held_up AS (
    SELECT l_orderkey,
           MIN(CASE WHEN l_receiptdate > l_commitdate THEN l_suppkey END) AS late_maker,
           COUNT(CASE WHEN l_receiptdate > l_commitdate THEN l_suppkey END) AS n_late
    FROM purchase_lines
    GROUP BY l_orderkey
    HAVING MIN(l_suppkey) <> MAX(l_suppkey)
       AND MIN(CASE WHEN l_receiptdate > l_commitdate THEN l_suppkey END)
         = MAX(CASE WHEN l_receiptdate > l_commitdate THEN l_suppkey END)
),
counted AS (
    SELECT s_name, CAST(SUM(n_late) AS BIGINT) AS numwait
    FROM held_up
    JOIN makers ON s_suppkey = late_maker
    JOIN countries ON s_nationkey = n_nationkey
    JOIN purchases ON o_orderkey = l_orderkey
    WHERE n_name = 'PELLORIA'
      AND o_orderstatus = 'F'
    GROUP BY s_name
),
ranked AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY numwait DESC, s_name) AS INT) AS rank, s_name, numwait
    FROM counted
)
SELECT rank, s_name, numwait FROM ranked
WHERE rank <= 100  -- top-k
ORDER BY rank
