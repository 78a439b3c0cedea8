-- Row, distinct, range and null counts of the bank ids and account numbers.
SELECT 'from_bank' AS column_name, count(*) AS row_count, count(DISTINCT from_bank) AS distinct_count,
       CAST(min(from_bank) AS BIGINT) AS min_value, CAST(max(from_bank) AS BIGINT) AS max_value,
       count(*) - count(from_bank) AS null_count FROM transfers
UNION ALL
SELECT 'to_bank', count(*), count(DISTINCT to_bank), CAST(min(to_bank) AS BIGINT), CAST(max(to_bank) AS BIGINT),
       count(*) - count(to_bank) FROM transfers
UNION ALL
SELECT 'account_from', count(*), count(DISTINCT account_from), NULL, NULL, count(*) - count(account_from) FROM transfers
UNION ALL
SELECT 'account_to', count(*), count(DISTINCT account_to), NULL, NULL, count(*) - count(account_to) FROM transfers
