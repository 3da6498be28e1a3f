WITH s AS (
  SELECT region, category, COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue
  FROM pos_transactions GROUP BY region, category
), p AS (SELECT region, category, CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT) < 0) <> (CAST(w1_revenue * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 20000 + abs(CAST(w1_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(w1_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS revenue_pct_change FROM s)
SELECT region, category, revenue_pct_change, COALESCE(revenue_pct_change < -20.0, false) AS flagged FROM p
