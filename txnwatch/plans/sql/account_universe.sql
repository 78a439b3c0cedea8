-- Every account on either side of a usable staged transfer.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           payment_format AS payment_method, is_laundering = 1 AS is_laundering
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
)
SELECT src_account_id AS account_id FROM stg
UNION
SELECT dst_account_id FROM stg
