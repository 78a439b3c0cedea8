-- Nulls per declared not-null staged column.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           is_laundering = 1 AS is_laundering
    FROM transfers
)
SELECT 'src_account_id' AS column_name, count(*) - count(src_account_id) AS null_count,
       count(*) - count(src_account_id) > 0 AS failed FROM stg
UNION ALL SELECT 'dst_account_id', count(*) - count(dst_account_id), count(*) - count(dst_account_id) > 0 FROM stg
UNION ALL SELECT 'txn_timestamp', count(*) - count(txn_timestamp), count(*) - count(txn_timestamp) > 0 FROM stg
UNION ALL SELECT 'amount', count(*) - count(amount), count(*) - count(amount) > 0 FROM stg
UNION ALL SELECT 'currency', count(*) - count(currency), count(*) - count(currency) > 0 FROM stg
UNION ALL SELECT 'is_laundering', count(*) - count(is_laundering), count(*) - count(is_laundering) > 0 FROM stg
