-- Transfers per calendar day and label.
SELECT CAST(date_trunc('day', "timestamp") AS TIMESTAMP) AS day, is_laundering, count(*) AS txn_count
FROM transfers GROUP BY 1, 2
