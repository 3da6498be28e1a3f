SELECT COUNT(*) AS row_count, COUNT(DISTINCT store_id) AS distinct_stores FROM pos_transactions
