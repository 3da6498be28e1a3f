WITH days AS (
  SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2025-11-16', TIMESTAMP '2025-12-01', INTERVAL 1 DAY)
), cleaned AS (
  SELECT txn_id, received_at, batch_id, sale_date, lower(trim(region, ' ')) AS region, lower(trim(category, ' ')) AS category,
         CAST(revenue * 100 AS HUGEINT) AS cents
  FROM pos_transactions
), known AS (
  SELECT d.day, c.* FROM days d JOIN cleaned c ON c.received_at < d.day + INTERVAL 2 DAY
  QUALIFY row_number() OVER (PARTITION BY d.day, c.txn_id ORDER BY c.received_at DESC, c.batch_id DESC) = 1
), final AS (
  SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, batch_id DESC) = 1
), known_sums AS (
  SELECT day, region, category, COALESCE(SUM(cents) FILTER (sale_date BETWEEN day - 13 AND day - 7), 0) AS b,
         COALESCE(SUM(cents) FILTER (sale_date BETWEEN day - 6 AND day), 0) AS c
  FROM known GROUP BY ALL
), final_sums AS (
  SELECT d.day, region, category, COALESCE(SUM(cents) FILTER (sale_date BETWEEN d.day - 13 AND d.day - 7), 0) AS b,
         COALESCE(SUM(cents) FILTER (sale_date BETWEEN d.day - 6 AND d.day), 0) AS c
  FROM final CROSS JOIN days d GROUP BY ALL
), changes AS (
  SELECT k.day, k.region, k.category,
         CASE WHEN k.b <> 0 THEN CAST((CASE WHEN (k.c < k.b) <> (k.b < 0) THEN -1 ELSE 1 END) * ((abs(k.c - k.b) * 20000 + abs(k.b)) // (2 * abs(k.b))) AS DOUBLE) / 100 END AS known_change,
         CASE WHEN f.b <> 0 THEN CAST((CASE WHEN (f.c < f.b) <> (f.b < 0) THEN -1 ELSE 1 END) * ((abs(f.c - f.b) * 20000 + abs(f.b)) // (2 * abs(f.b))) AS DOUBLE) / 100 END AS final_change
  FROM known_sums k JOIN final_sums f USING (day, region, category)
)
SELECT day, region, category, known_change, final_change, COALESCE(final_change < -20, FALSE) AS confirmed
FROM changes WHERE known_change < -20
