-- Minimum, maximum and exact interpolated median of both amounts.
SELECT 'amount_paid' AS column_name, min(amount_paid) AS min_amount, max(amount_paid) AS max_amount,
       quantile_cont(amount_paid, 0.5) AS median_amount FROM transfers
UNION ALL
SELECT 'amount_received', min(amount_received), max(amount_received), quantile_cont(amount_received, 0.5)
FROM transfers
