-- Senders paying at least eight distinct receiver keys over the whole period.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL AND account_to IS NOT NULL
)
SELECT src AS account_id, 'fan_out' AS rule_name, count(DISTINCT dst) AS destination_count,
       round(count(DISTINCT dst) / 8 * 100) / 100 AS severity
FROM tx GROUP BY src HAVING count(DISTINCT dst) >= 8
