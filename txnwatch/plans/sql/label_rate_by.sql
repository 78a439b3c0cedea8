-- Transfers, labelled transfers and labelled percentage per receiving currency.
SELECT receiving_currency AS value, count(*) AS txn_count,
       count(*) FILTER (WHERE is_laundering = 1) AS laundering_count,
       (count(*) FILTER (WHERE is_laundering = 1)) * 100.0 / count(*) AS laundering_rate_pct
FROM transfers GROUP BY receiving_currency
