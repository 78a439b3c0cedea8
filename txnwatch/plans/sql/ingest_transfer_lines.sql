-- Good lines of the raw CSV delivery, typed; malformed lines are left out.
WITH lines AS (
    SELECT line_no, regexp_replace(line, '\r$', '') AS line FROM transfer_lines
),
body AS (
    SELECT line_no, string_split(line, ',') AS f FROM lines
    WHERE line <> 'Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency,Amount Paid,Payment Currency,Payment Format,Is Laundering'
      AND line <> ''
),
typed AS (
    SELECT line_no, f, try_strptime(f[1], '%Y/%m/%d %H:%M') AS ts FROM body WHERE len(f) = 11
)
SELECT line_no, CAST(ts AS TIMESTAMP) AS "timestamp", CAST(f[2] AS INTEGER) AS from_bank, f[3] AS account_from,
       CAST(f[4] AS INTEGER) AS to_bank, f[5] AS account_to, CAST(f[6] AS DOUBLE) AS amount_received,
       f[7] AS receiving_currency, CAST(f[8] AS DOUBLE) AS amount_paid, f[9] AS payment_currency,
       f[10] AS payment_format, CAST(f[11] AS TINYINT) AS is_laundering
FROM typed
WHERE ts IS NOT NULL AND strftime(ts, '%Y/%m/%d %H:%M') = f[1]
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND regexp_full_match(f[11], '[+-]?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IN (0, 1)
  AND regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[8], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
