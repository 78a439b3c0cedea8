-- Sending-side aggregates per account.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           payment_format AS payment_method, is_laundering = 1 AS is_laundering
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
)
SELECT src_account_id AS account_id,
       count(*) AS total_txn_sent,
       sum(amount) AS total_amount_sent,
       avg(amount) AS avg_amount_sent,
       stddev_samp(amount) AS stddev_amount_sent,
       max(amount) AS max_single_txn_sent,
       min(amount) AS min_single_txn_sent,
       count(DISTINCT dst_account_id) AS unique_destinations_sent,
       count(DISTINCT currency) AS unique_currencies_sent,
       count(DISTINCT payment_method) AS unique_payment_methods_sent,
       min(txn_timestamp) AS first_txn_sent_at,
       max(txn_timestamp) AS last_txn_sent_at,
       CAST(date_diff('day', min(txn_timestamp), max(txn_timestamp)) AS INTEGER) AS active_days_sent,
       count(*) FILTER (WHERE is_laundering) AS laundering_txn_count_sent,
       (count(*) FILTER (WHERE is_laundering)) / count(*) AS laundering_rate_sent
FROM stg
GROUP BY src_account_id
