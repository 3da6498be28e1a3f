SELECT sale_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE received_at >= CAST(sale_date + CAST(8 - isodow(sale_date) AS INTEGER) AS TIMESTAMP)) AS late_rows,
       COALESCE(SUM(revenue) FILTER (WHERE received_at >= CAST(sale_date + CAST(8 - isodow(sale_date) AS INTEGER) AS TIMESTAMP)), 0) AS late_revenue
FROM pos_transactions
WHERE sale_date IS NOT NULL
GROUP BY sale_date
