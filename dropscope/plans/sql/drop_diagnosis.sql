WITH latest AS (
  SELECT * FROM pos_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, batch_id DESC) = 1
), placed AS (
  SELECT o.region, lower(trim(l.category, ' ')) AS category, l.store_id, l.product_name,
         CASE WHEN l.week = '2025-W47' THEN CAST(l.revenue * 100 AS HUGEINT) ELSE 0 END AS b,
         CASE WHEN l.week = '2025-W48' THEN CAST(l.revenue * 100 AS HUGEINT) ELSE 0 END AS c
  FROM latest l JOIN outlets o USING (store_id) WHERE l.category IS NOT NULL
), segments AS (
  SELECT region, category, COALESCE(SUM(b), 0) AS b, COALESCE(SUM(c), 0) AS c FROM placed GROUP BY ALL
), stores AS (
  SELECT * FROM (
    SELECT region, category, store_id AS member, COALESCE(SUM(b), 0) AS b, COALESCE(SUM(c), 0) AS c FROM placed GROUP BY ALL
  ) QUALIFY row_number() OVER (PARTITION BY region, category ORDER BY b - c DESC, member NULLS LAST) = 1
), products AS (
  SELECT * FROM (
    SELECT region, category, product_name AS member, COALESCE(SUM(b), 0) AS b, COALESCE(SUM(c), 0) AS c FROM placed GROUP BY ALL
  ) QUALIFY row_number() OVER (PARTITION BY region, category ORDER BY b - c DESC, member NULLS LAST) = 1
), parts AS (
  SELECT s.region, s.category, 'all' AS part, NULL AS member, s.b, s.c FROM segments s
  UNION ALL SELECT s.region, s.category, 'store', t.member, s.b - t.b, s.c - t.c FROM segments s JOIN stores t USING (region, category)
  UNION ALL SELECT s.region, s.category, 'product', t.member, s.b - t.b, s.c - t.c FROM segments s JOIN products t USING (region, category)
), changes AS (
  SELECT *, CASE WHEN b <> 0 THEN CAST((CASE WHEN (c < b) <> (b < 0) THEN -1 ELSE 1 END) * ((abs(c - b) * 20000 + abs(b)) // (2 * abs(b))) AS DOUBLE) / 100 END AS change
  FROM parts
)
SELECT a.region, a.category, CAST(a.b AS DECIMAL(28,2)) / 100 AS w1_revenue, CAST(a.c AS DECIMAL(28,2)) / 100 AS w2_revenue,
       a.change AS revenue_pct_change, s.member AS top_store, s.change AS change_without_store,
       p.member AS top_product, p.change AS change_without_product,
       CASE WHEN COALESCE(s.change >= -20, TRUE) AND COALESCE(p.change >= -20, TRUE) THEN 'mixed'
            WHEN COALESCE(s.change >= -20, TRUE) THEN 'store_specific'
            WHEN COALESCE(p.change >= -20, TRUE) THEN 'product_specific' ELSE 'systemic' END AS scope
FROM changes a JOIN changes s ON a.region = s.region AND a.category = s.category AND s.part = 'store'
JOIN changes p ON a.region = p.region AND a.category = p.category AND p.part = 'product'
WHERE a.part = 'all' AND a.b > 0 AND a.change < -20
