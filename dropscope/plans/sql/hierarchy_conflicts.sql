SELECT 'store_region' AS kind, store_id AS member, list_sort(list(DISTINCT region)) AS seen
FROM pos_transactions WHERE region IS NOT NULL
GROUP BY store_id HAVING COUNT(DISTINCT region) > 1
UNION ALL
SELECT 'product_category', product_name, list_sort(list(DISTINCT category))
FROM pos_transactions WHERE category IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_name HAVING COUNT(DISTINCT category) > 1
