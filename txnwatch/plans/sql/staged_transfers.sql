-- Staged transfers: bank-qualified keys, day, renamed columns, boolean label.
SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
       CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
       "timestamp" AS txn_timestamp,
       CAST(date_trunc('day', "timestamp") AS TIMESTAMP) AS txn_date,
       amount_paid AS amount,
       payment_currency AS currency,
       payment_format AS payment_method,
       is_laundering = 1 AS is_laundering
FROM transfers
