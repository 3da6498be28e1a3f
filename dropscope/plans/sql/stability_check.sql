WITH s AS (
  SELECT region, category, COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue
  FROM pos_transactions GROUP BY region, category
), c AS (
  SELECT region, category, CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 100 AS DOUBLE) / CAST(CAST(w1_revenue * 100 AS HUGEINT) AS DOUBLE) END AS change,
         CASE WHEN region = 'Harbourside' AND category = 'Fresh Produce' THEN -50.0 ELSE -15.0 END AS low,
         CASE WHEN region = 'Harbourside' AND category = 'Fresh Produce' THEN -30.0 ELSE 15.0 END AS high
  FROM s
)
SELECT region, category, change, CAST(low AS DOUBLE) AS low, CAST(high AS DOUBLE) AS high,
       COALESCE(low < change AND change < high, false) AS passed
FROM c
