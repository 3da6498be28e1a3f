WITH latest AS (
  SELECT lower(trim(region, ' ')) AS region, store_id, lower(trim(category, ' ')) AS category, product_name, week,
         CAST(revenue * 100 AS HUGEINT) AS cents
  FROM pos_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, batch_id DESC) = 1
), sums AS (
  SELECT 2 - GROUPING(region) - GROUPING(store_id) AS p, 2 - GROUPING(category) - GROUPING(product_name) AS g,
         region, store_id, category, product_name, COALESCE(SUM(cents) FILTER (week = '2025-W47'), 0) AS b,
         COALESCE(SUM(cents) FILTER (week = '2025-W48'), 0) AS c
  FROM latest
  GROUP BY GROUPING SETS ((), (region), (region, store_id), (category), (category, product_name), (region, category),
                          (region, category, product_name), (region, store_id, category), (region, store_id, category, product_name))
), fell AS (
  SELECT * FROM sums WHERE p + g > 0 AND b > 0 AND c < b AND ((b - c) * 20000 + b) // (2 * b) > 2000
    AND (b - c) * 1000 >= (SELECT b FROM sums WHERE p + g = 0)
)
SELECT ['all', 'region', 'store'][p + 1] AS place, ['all', 'category', 'product'][g + 1] AS goods, region, store_id, category,
       product_name, CAST(b AS DECIMAL(38,2)) / 100 AS w1_revenue, CAST(c AS DECIMAL(38,2)) / 100 AS w2_revenue,
       -CAST(((b - c) * 20000 + b) // (2 * b) AS DOUBLE) / 100 AS revenue_pct_change
FROM fell f
WHERE NOT EXISTS (
  SELECT 1 FROM fell w
  WHERE w.p <= f.p AND w.g <= f.g AND w.p + w.g < f.p + f.g
    AND (w.p < 1 OR w.region IS NOT DISTINCT FROM f.region) AND (w.p < 2 OR w.store_id IS NOT DISTINCT FROM f.store_id)
    AND (w.g < 1 OR w.category IS NOT DISTINCT FROM f.category)
    AND (w.g < 2 OR w.product_name IS NOT DISTINCT FROM f.product_name))
