-- 1 for accounts on either side of a labelled transfer, else 0.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           payment_format AS payment_method, is_laundering = 1 AS is_laundering
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
),
sides AS (
    SELECT src_account_id AS account_id, is_laundering FROM stg
    UNION ALL
    SELECT dst_account_id, is_laundering FROM stg
)
SELECT account_id, CAST(max(CASE WHEN is_laundering THEN 1 ELSE 0 END) AS INTEGER) AS is_laundering_involved
FROM sides
GROUP BY account_id
