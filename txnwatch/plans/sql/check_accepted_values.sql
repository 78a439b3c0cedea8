-- Staged currencies outside the accepted list, with their row counts.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           is_laundering = 1 AS is_laundering
    FROM transfers
)
SELECT 'currency' AS column_name, currency AS value, count(*) AS row_count
FROM stg
WHERE currency IS NOT NULL AND currency NOT IN ('US Dollar', 'Euro', 'Yuan', 'UK Pound', 'Australian Dollar',
    'Swiss Franc', 'Brazil Real', 'Canadian Dollar', 'Saudi Riyal', 'Mexican Peso', 'Yen', 'Ruble', 'Bitcoin',
    'Shekel', 'Rupee')
GROUP BY currency
