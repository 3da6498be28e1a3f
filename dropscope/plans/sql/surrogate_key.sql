SELECT row_number() OVER (ORDER BY received_at, txn_id, batch_id) AS id, *
FROM pos_transactions
