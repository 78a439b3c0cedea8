-- Receiving-side aggregates per account, on the paid amount and currency.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           payment_format AS payment_method, is_laundering = 1 AS is_laundering
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
)
SELECT dst_account_id AS account_id,
       count(*) AS total_txn_received,
       sum(amount) AS total_amount_received,
       avg(amount) AS avg_amount_received,
       stddev_samp(amount) AS stddev_amount_received,
       max(amount) AS max_single_txn_received,
       min(amount) AS min_single_txn_received,
       count(DISTINCT src_account_id) AS unique_sources_received,
       count(DISTINCT currency) AS unique_currencies_received,
       count(DISTINCT payment_method) AS unique_payment_methods_received,
       min(txn_timestamp) AS first_txn_received_at,
       max(txn_timestamp) AS last_txn_received_at,
       CAST(date_diff('day', min(txn_timestamp), max(txn_timestamp)) AS INTEGER) AS active_days_received,
       count(*) FILTER (WHERE is_laundering) AS laundering_txn_count_received,
       (count(*) FILTER (WHERE is_laundering)) / count(*) AS laundering_rate_received
FROM stg
GROUP BY dst_account_id
