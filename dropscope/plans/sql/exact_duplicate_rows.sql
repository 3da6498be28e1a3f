SELECT txn_id, batch_id, COUNT(*) AS copies FROM pos_transactions
GROUP BY txn_id, batch_id HAVING COUNT(*) > 1
