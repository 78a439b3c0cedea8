-- The 35-column account feature table.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           payment_format AS payment_method, is_laundering = 1 AS is_laundering
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
),
s AS (
    SELECT src_account_id AS account_id, count(*) AS n, sum(amount) AS total, avg(amount) AS mean,
           stddev_samp(amount) AS sd, max(amount) AS hi, min(amount) AS lo,
           count(DISTINCT dst_account_id) AS partners, count(DISTINCT currency) AS currencies,
           count(DISTINCT payment_method) AS methods, min(txn_timestamp) AS first_at,
           max(txn_timestamp) AS last_at,
           CAST(date_diff('day', min(txn_timestamp), max(txn_timestamp)) AS INTEGER) AS span,
           count(*) FILTER (WHERE is_laundering) AS labelled
    FROM stg GROUP BY src_account_id
),
r AS (
    SELECT dst_account_id AS account_id, count(*) AS n, sum(amount) AS total, avg(amount) AS mean,
           stddev_samp(amount) AS sd, max(amount) AS hi, min(amount) AS lo,
           count(DISTINCT src_account_id) AS partners, count(DISTINCT currency) AS currencies,
           count(DISTINCT payment_method) AS methods, min(txn_timestamp) AS first_at,
           max(txn_timestamp) AS last_at,
           CAST(date_diff('day', min(txn_timestamp), max(txn_timestamp)) AS INTEGER) AS span,
           count(*) FILTER (WHERE is_laundering) AS labelled
    FROM stg GROUP BY dst_account_id
),
feat AS (
    SELECT coalesce(s.account_id, r.account_id) AS account_id,
           coalesce(s.n, 0) AS total_txn_sent,
           coalesce(s.total, 0) AS total_amount_sent,
           coalesce(s.mean, 0) AS avg_amount_sent,
           coalesce(s.sd, 0) AS stddev_amount_sent,
           coalesce(s.hi, 0) AS max_single_txn_sent,
           coalesce(s.lo, 0) AS min_single_txn_sent,
           coalesce(s.partners, 0) AS unique_destinations_sent,
           s.first_at AS first_txn_sent_at,
           s.last_at AS last_txn_sent_at,
           coalesce(s.span, 0) AS active_days_sent,
           coalesce(s.currencies, 0) AS unique_currencies_sent,
           coalesce(s.methods, 0) AS unique_payment_methods_sent,
           coalesce(s.labelled, 0) AS laundering_txn_count_sent,
           CASE WHEN s.span > 0 THEN s.n / s.span END AS avg_daily_txn_sent,
           CASE WHEN s.n > 0 THEN s.partners / s.n END AS destination_diversity_ratio_sent,
           CASE WHEN s.n > 0 THEN s.labelled / s.n END AS laundering_ratio_sent,
           coalesce(r.n, 0) AS total_txn_received,
           coalesce(r.total, 0) AS total_amount_received,
           coalesce(r.mean, 0) AS avg_amount_received,
           coalesce(r.sd, 0) AS stddev_amount_received,
           coalesce(r.hi, 0) AS max_single_txn_received,
           coalesce(r.lo, 0) AS min_single_txn_received,
           coalesce(r.partners, 0) AS unique_sources_received,
           r.first_at AS first_txn_received_at,
           r.last_at AS last_txn_received_at,
           coalesce(r.span, 0) AS active_days_received,
           coalesce(r.currencies, 0) AS unique_currencies_received,
           coalesce(r.methods, 0) AS unique_payment_methods_received,
           coalesce(r.labelled, 0) AS laundering_txn_count_received,
           CASE WHEN r.span > 0 THEN r.n / r.span END AS avg_daily_txn_received,
           CASE WHEN r.n > 0 THEN r.partners / r.n END AS source_diversity_ratio_received,
           CASE WHEN r.n > 0 THEN r.labelled / r.n END AS laundering_ratio_received,
           CASE WHEN coalesce(r.total, 0) > 0 THEN coalesce(s.total, 0) / r.total END AS send_receive_ratio,
           CASE WHEN coalesce(s.labelled, 0) + coalesce(r.labelled, 0) > 0 THEN 1 ELSE 0 END AS is_laundering_involved
    FROM s FULL OUTER JOIN r ON s.account_id = r.account_id
)
SELECT * FROM feat
