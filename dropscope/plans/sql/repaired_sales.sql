WITH latest AS (
  SELECT *, CAST(revenue * 100 AS HUGEINT) AS r, CAST(unit_price * 100 AS HUGEINT) AS p, CAST(units_sold AS HUGEINT) AS u
  FROM pos_transactions QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, batch_id DESC) = 1
), amounts AS (
  SELECT txn_id, sale_date, store_id, category, product_name, shift, cost,
         CASE WHEN u IS NULL AND p <> 0 AND r % p = 0 THEN r // p ELSE u END AS u,
         CASE WHEN p IS NULL AND u <> 0 AND r % u = 0 AND abs(r // u) < 10000000000 THEN r // u ELSE p END AS p,
         CASE WHEN r IS NULL THEN u * p ELSE r END AS r
  FROM latest
), matched AS (
  SELECT a.txn_id, MIN(c.sku) AS sku, MIN(c.category) AS category
  FROM amounts a JOIN catalog c ON c.product_name = a.product_name
    AND (a.category IS NULL OR lower(trim(a.category, ' ')) = lower(trim(c.category, ' ')))
  GROUP BY a.txn_id HAVING COUNT(*) = 1
)
SELECT a.txn_id, a.sale_date, strftime(a.sale_date, '%G-W%V') AS week, o.region, a.store_id, m.sku, m.category, a.product_name,
       a.shift, CAST(a.u AS BIGINT) AS units_sold, CAST(a.p AS DECIMAL(18,2)) / 100 AS unit_price,
       CAST(a.r AS DECIMAL(28,2)) / 100 AS revenue,
       COALESCE(a.cost, CAST(sign(a.r) * ((abs(a.r) * 35 + 50) // 100) AS DECIMAL(28,2)) / 100) AS cost
FROM amounts a JOIN outlets o USING (store_id) JOIN matched m USING (txn_id)
WHERE a.sale_date IS NOT NULL AND a.shift IS NOT NULL AND a.u IS NOT NULL AND a.p IS NOT NULL AND a.r IS NOT NULL
