SELECT 'store' AS kind, store_id, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS product_name, COUNT(*) AS rows
FROM pos_transactions p
WHERE NOT EXISTS (SELECT 1 FROM outlets o WHERE o.store_id = p.store_id)
GROUP BY store_id
UNION ALL
SELECT 'product', NULL, category, product_name, COUNT(*)
FROM pos_transactions p
WHERE category IS NOT NULL AND product_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.category = p.category AND c.product_name = p.product_name)
GROUP BY category, product_name
