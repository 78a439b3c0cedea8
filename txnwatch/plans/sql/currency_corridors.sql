-- Currency pairs with more than 10,000 transfers, the 20 with the highest labelled rate.
SELECT receiving_currency, payment_currency, count(*) AS total,
       count(*) FILTER (WHERE is_laundering = 1) AS laundering,
       (count(*) FILTER (WHERE is_laundering = 1)) * 100.0 / count(*) AS laundering_rate_pct
FROM transfers GROUP BY 1, 2 HAVING count(*) > 10000
ORDER BY laundering_rate_pct DESC, total DESC, receiving_currency, payment_currency
LIMIT 20
