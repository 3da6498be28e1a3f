WITH s AS (
  SELECT region, category,
         COALESCE(SUM(CASE WHEN week = '2025-W45' THEN revenue END), 0) AS r45,
         COALESCE(SUM(CASE WHEN week = '2025-W46' THEN revenue END), 0) AS r46,
         COALESCE(SUM(CASE WHEN week = '2025-W47' THEN revenue END), 0) AS r47,
         COALESCE(SUM(CASE WHEN week = '2025-W48' THEN revenue END), 0) AS r48
  FROM pos_transactions GROUP BY region, category
), l AS (
  SELECT region, category, '2025-W46' AS week, '2025-W45' AS prev_week, r45 AS prev_revenue, r46 AS cur_revenue FROM s
  UNION ALL SELECT region, category, '2025-W47', '2025-W46', r46, r47 FROM s
  UNION ALL SELECT region, category, '2025-W48', '2025-W47', r47, r48 FROM s
)
SELECT region, category, week, prev_week, prev_revenue, cur_revenue,
       CASE WHEN CAST(prev_revenue * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN (CAST(cur_revenue * 100 AS HUGEINT) - CAST(prev_revenue * 100 AS HUGEINT) < 0) <> (CAST(prev_revenue * 100 AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((abs(CAST(cur_revenue * 100 AS HUGEINT) - CAST(prev_revenue * 100 AS HUGEINT)) * 20000 + abs(CAST(prev_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS revenue_pct_change
FROM l
