WITH RECURSIVE latest AS (
  SELECT lower(trim(region, ' ')) AS region, lower(trim(category, ' ')) AS category, sale_date, revenue
  FROM pos_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, batch_id DESC) = 1
), segments AS (
  SELECT DISTINCT region, category FROM latest WHERE region IS NOT NULL AND category IS NOT NULL
), daily AS (
  SELECT s.region, s.category, d.day, COALESCE(SUM(CAST(l.revenue * 100 AS HUGEINT)), 0) AS c
  FROM segments s CROSS JOIN (SELECT DATE '2025-11-03' + CAST(range AS INTEGER) AS day FROM range(28)) d
  LEFT JOIN latest l ON l.region = s.region AND l.category = s.category AND l.sale_date = d.day
  GROUP BY ALL
), judged AS (
  SELECT region, category, day, CAST(NULL AS HUGEINT) AS b, c, FALSE AS low, c AS usual FROM daily WHERE day < DATE '2025-11-10'
  UNION ALL
  SELECT region, category, day, b, c, low, CASE WHEN low THEN b ELSE c END
  FROM (
    SELECT d.region, d.category, d.day, j.usual AS b, d.c,
           CASE WHEN j.usual > 0 AND d.c < j.usual THEN ((j.usual - d.c) * 20000 + j.usual) // (2 * j.usual) > 2000 ELSE FALSE END AS low
    FROM judged j JOIN daily d ON d.region = j.region AND d.category = j.category AND d.day = j.day + 7
  )
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY region, category ORDER BY day) AS INTEGER) AS run FROM judged WHERE low
)
SELECT region, category, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS days,
       CAST(SUM(b) AS DECIMAL(38,2)) / 100 AS usual_revenue, CAST(SUM(c) AS DECIMAL(38,2)) / 100 AS actual_revenue,
       CAST(SUM(b) - SUM(c) AS DECIMAL(38,2)) / 100 AS lost_revenue, MAX(day) < DATE '2025-11-30' AS ended
FROM numbered GROUP BY region, category, run
