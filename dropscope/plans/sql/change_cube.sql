WITH s AS (
  SELECT region, category, shift,
         COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS w1_revenue,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS w2_revenue,
         GROUPING(region) AS gr, GROUPING(category) AS gc, GROUPING(shift) AS gs
  FROM pos_transactions
  GROUP BY CUBE (region, category, shift)
)
SELECT concat_ws(',', CASE WHEN gr = 0 THEN 'region' END, CASE WHEN gc = 0 THEN 'category' END,
                 CASE WHEN gs = 0 THEN 'shift' END) AS dims,
       region, category, shift, w1_revenue, w2_revenue, CASE WHEN CAST(w1_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT) < 0) <> (CAST(w1_revenue * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(w2_revenue * 100 AS HUGEINT) - CAST(w1_revenue * 100 AS HUGEINT)) * 20000 + abs(CAST(w1_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(w1_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS revenue_pct_change
FROM s
