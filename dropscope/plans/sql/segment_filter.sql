SELECT * FROM pos_transactions
WHERE region = 'Harbourside' AND category = 'Fresh Produce' AND week = '2025-W48'
