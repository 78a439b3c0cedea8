-- The eight staging tests with their offending row counts.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           is_laundering = 1 AS is_laundering
    FROM transfers
),
counts AS (
    SELECT 'not_null_src_account_id' AS check_name, 'src_account_id' AS column_name, count(*) - count(src_account_id) AS failures, 'error' AS severity FROM stg
    UNION ALL SELECT 'not_null_dst_account_id', 'dst_account_id', count(*) - count(dst_account_id), 'error' FROM stg
    UNION ALL SELECT 'not_null_txn_timestamp', 'txn_timestamp', count(*) - count(txn_timestamp), 'error' FROM stg
    UNION ALL SELECT 'not_null_amount', 'amount', count(*) - count(amount), 'error' FROM stg
    UNION ALL SELECT 'not_null_currency', 'currency', count(*) - count(currency), 'error' FROM stg
    UNION ALL SELECT 'not_null_is_laundering', 'is_laundering', count(*) - count(is_laundering), 'error' FROM stg
    UNION ALL SELECT 'accepted_values_currency', 'currency', count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN (
        'US Dollar', 'Euro', 'Yuan', 'UK Pound', 'Australian Dollar', 'Swiss Franc', 'Brazil Real', 'Canadian Dollar',
        'Saudi Riyal', 'Mexican Peso', 'Yen', 'Ruble', 'Bitcoin', 'Shekel', 'Rupee')), 'error' FROM stg
    UNION ALL SELECT 'accepted_values_is_laundering', 'is_laundering',
        count(*) FILTER (WHERE is_laundering IS NOT NULL AND is_laundering NOT IN (true, false)), 'warn' FROM stg
)
SELECT check_name, column_name, failures, severity, failures = 0 AS passed FROM counts
