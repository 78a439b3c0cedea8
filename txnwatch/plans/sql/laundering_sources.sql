-- Senders with at least one labelled transfer.
SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS account_id,
       count(*) FILTER (WHERE is_laundering = 1) AS laundering_count,
       count(*) AS total_count
FROM transfers
WHERE from_bank IS NOT NULL AND account_from IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE is_laundering = 1) > 0
