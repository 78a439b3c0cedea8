-- Accounts with at least two reciprocal partners, regardless of time and amount.
WITH stg AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src_account_id,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst_account_id,
           "timestamp" AS txn_timestamp, amount_paid AS amount, payment_currency AS currency,
           payment_format AS payment_method, is_laundering = 1 AS is_laundering
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
),
edges AS (SELECT DISTINCT src_account_id AS a, dst_account_id AS b FROM stg),
partners AS (
    SELECT e.a AS account_id, count(DISTINCT e.b) AS metric_value
    FROM edges e JOIN edges back ON back.a = e.b AND back.b = e.a
    GROUP BY e.a
),
labelled AS (SELECT DISTINCT src_account_id AS account_id FROM stg WHERE is_laundering)
SELECT p.account_id, 'cycle' AS rule_name, p.metric_value,
       round(p.metric_value / 2 * 100) / 100 AS severity,
       l.account_id IS NOT NULL AS ground_truth_label
FROM partners p LEFT JOIN labelled l ON l.account_id = p.account_id
WHERE p.metric_value >= 2
