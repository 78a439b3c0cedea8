-- Shape of the stored feature table.
SELECT count(DISTINCT account_id) AS row_count, 35 AS column_count, true AS has_account_id, true AS has_target
FROM (
    SELECT unnest([CAST(from_bank AS VARCHAR) || ':' || account_from, CAST(to_bank AS VARCHAR) || ':' || account_to]) AS account_id
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL
      AND account_to IS NOT NULL AND "timestamp" IS NOT NULL AND amount_paid IS NOT NULL
)
