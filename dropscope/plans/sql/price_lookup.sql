WITH r AS (SELECT DISTINCT ON (txn_id, batch_id) txn_id, batch_id, category, product_name FROM pos_transactions),
k AS (SELECT category, product_name, COUNT(*) AS n, MAX(unit_price) AS price FROM catalog GROUP BY category, product_name)
SELECT txn_id, batch_id,
       CASE WHEN n = 1 AND price IS NOT NULL THEN price END AS list_price,
       CASE WHEN n IS NULL THEN 'unknown' WHEN n > 1 THEN 'ambiguous' WHEN price IS NULL THEN 'unpriced' ELSE 'ok' END AS price_status
FROM r LEFT JOIN k ON r.category = k.category AND r.product_name = k.product_name
