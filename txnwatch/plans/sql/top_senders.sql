-- The 100 busiest senders with distinct receiving numbers, volume and labelled count.
SELECT from_bank, account_from, count(*) AS txn_count, count(DISTINCT account_to) AS unique_counterparties,
       sum(amount_paid) AS total_volume, count(*) FILTER (WHERE is_laundering = 1) AS laundering_count
FROM transfers GROUP BY 1, 2
ORDER BY txn_count DESC, from_bank, account_from
LIMIT 100
