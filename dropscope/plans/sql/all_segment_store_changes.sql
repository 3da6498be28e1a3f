WITH s AS (
  SELECT region, category, store_id, COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W47' THEN units_sold END), 0) AS w1_units,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN units_sold END), 0) AS w2_units
  FROM pos_transactions GROUP BY region, category, store_id
)
SELECT region, category, store_id, w1_revenue, w2_revenue,
       CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT) < 0) <> (CAST(w1_revenue * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 20000 + abs(CAST(w1_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(w1_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS revenue_pct_change,
       w1_units, w2_units,
       CASE WHEN CAST(w1_units AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(w2_units AS HUGEINT) - CAST(w1_units AS HUGEINT) < 0) <> (CAST(w1_units AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(w2_units AS HUGEINT) - CAST(w1_units AS HUGEINT)) * 20000 + abs(CAST(w1_units AS HUGEINT))) // (2 * abs(CAST(w1_units AS HUGEINT)))) AS DOUBLE) / 100 END AS units_pct_change,
       RANK() OVER (PARTITION BY region, category ORDER BY CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 100 AS DOUBLE) / CAST(CAST(w1_revenue * 100 AS HUGEINT) AS DOUBLE) END ASC NULLS LAST) AS rank_in_segment
FROM s
