WITH seg AS (
  SELECT region, category, COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue
  FROM pos_transactions GROUP BY region, category
), worst AS (
  SELECT region, category, CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT) < 0) <> (CAST(w1_revenue * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 20000 + abs(CAST(w1_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(w1_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS revenue_pct_change
  FROM seg WHERE w1_revenue <> 0
  ORDER BY CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 100 AS DOUBLE) / CAST(CAST(w1_revenue * 100 AS HUGEINT) AS DOUBLE) END, region NULLS LAST, category NULLS LAST
  LIMIT 1
), rows AS (
  SELECT p.* FROM pos_transactions p JOIN worst w ON p.region IS NOT DISTINCT FROM w.region AND p.category IS NOT DISTINCT FROM w.category
), m AS (
  SELECT 'store' AS level, store_id AS member,
         COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue
  FROM rows GROUP BY store_id
  UNION ALL
  SELECT 'product', product_name,
         COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0),
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0)
  FROM rows GROUP BY product_name
), d AS (
  SELECT *, w2_revenue - w1_revenue AS delta, SUM(w2_revenue - w1_revenue) OVER (PARTITION BY level) AS seg_delta FROM m
)
SELECT level, member, w1_revenue, w2_revenue, delta,
       CASE WHEN seg_delta <> 0 THEN CAST(delta AS DOUBLE) / CAST(seg_delta AS DOUBLE) END AS share
FROM d
