-- Receivers paid by at least eight distinct sender keys over the whole period.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL AND account_to IS NOT NULL
)
SELECT dst AS account_id, 'fan_in' AS rule_name, count(DISTINCT src) AS source_count,
       round(count(DISTINCT src) / 8 * 100) / 100 AS severity
FROM tx GROUP BY dst HAVING count(DISTINCT src) >= 8
