WITH products AS (
  SELECT region, category, product_name,
         COALESCE(SUM(units_sold) FILTER (week = '2025-W47'), 0) AS u1, COALESCE(SUM(units_sold) FILTER (week = '2025-W48'), 0) AS u2,
         CAST(COALESCE(SUM(revenue) FILTER (week = '2025-W47'), 0) * 100 AS HUGEINT) AS r1,
         CAST(COALESCE(SUM(revenue) FILTER (week = '2025-W48'), 0) * 100 AS HUGEINT) AS r2
  FROM pos_transactions GROUP BY ALL
), effects AS (
  SELECT region, category, r2 - r1 AS change, u1 > 0 AND u2 > 0 AS sold,
         CASE WHEN u1 > 0 AND u2 > 0 THEN CAST(sign((u2 - u1) * r1) AS HUGEINT) * ((2 * abs((u2 - u1) * r1) + u1) // (2 * u1)) END AS volume
  FROM products
)
SELECT region, category, CAST(SUM(change) AS DECIMAL(29,2)) / 100 AS revenue_change,
       CAST(COALESCE(SUM(volume), 0) AS DECIMAL(29,2)) / 100 AS volume_effect,
       CAST(COALESCE(SUM(change - volume), 0) AS DECIMAL(29,2)) / 100 AS price_effect,
       CAST(COALESCE(SUM(change) FILTER (NOT sold), 0) AS DECIMAL(29,2)) / 100 AS range_effect
FROM effects GROUP BY region, category
