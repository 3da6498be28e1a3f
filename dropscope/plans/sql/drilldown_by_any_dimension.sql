WITH worst AS (
  SELECT region, category,
         CAST(COALESCE(SUM(revenue) FILTER (week = '2025-W47'), 0) * 100 AS HUGEINT) AS b,
         CAST(COALESCE(SUM(revenue) FILTER (week = '2025-W48'), 0) * 100 AS HUGEINT) AS c
  FROM pos_transactions GROUP BY ALL HAVING b <> 0
  ORDER BY CAST((c - b) * 100 AS DOUBLE) / CAST(b AS DOUBLE), region NULLS LAST, category NULLS LAST LIMIT 1
), brands AS (
  SELECT product_name, lower(trim(category, ' ')) AS category, any_value(brand) AS brand
  FROM catalog GROUP BY ALL HAVING COUNT(*) = 1
), rows AS (
  SELECT p.*, o.store_format, c.brand
  FROM pos_transactions p JOIN worst w ON p.region IS NOT DISTINCT FROM w.region AND p.category IS NOT DISTINCT FROM w.category
  LEFT JOIN outlets o ON p.store_id = o.store_id
  LEFT JOIN brands c ON p.product_name = c.product_name AND lower(trim(p.category, ' ')) = c.category
), members AS (
  SELECT 'brand' AS dimension, brand AS member, * FROM rows
  UNION ALL SELECT 'store_format', store_format, * FROM rows
  UNION ALL SELECT 'shift', shift, * FROM rows
), s AS (
  SELECT dimension, member, COALESCE(SUM(revenue) FILTER (week = '2025-W47'), 0) AS w1_revenue,
         COALESCE(SUM(revenue) FILTER (week = '2025-W48'), 0) AS w2_revenue,
         COALESCE(SUM(units_sold) FILTER (week = '2025-W47'), 0) AS w1_units,
         COALESCE(SUM(units_sold) FILTER (week = '2025-W48'), 0) AS w2_units,
         CAST(w1_revenue * 100 AS HUGEINT) AS b, CAST(w2_revenue * 100 AS HUGEINT) AS c,
         CAST(w1_units AS HUGEINT) AS d, CAST(w2_units AS HUGEINT) AS e
  FROM members GROUP BY dimension, member
)
SELECT dimension, member, w1_revenue, w2_revenue,
       CASE WHEN b <> 0 THEN CAST((CASE WHEN (c < b) <> (b < 0) THEN -1 ELSE 1 END) * ((abs(c - b) * 20000 + abs(b)) // (2 * abs(b))) AS DOUBLE) / 100 END AS revenue_pct_change,
       w1_units, w2_units,
       CASE WHEN d <> 0 THEN CAST((CASE WHEN (e < d) <> (d < 0) THEN -1 ELSE 1 END) * ((abs(e - d) * 20000 + abs(d)) // (2 * abs(d))) AS DOUBLE) / 100 END AS units_pct_change
FROM s
