-- Every receiver and time whose trailing ten-day window holds at least 8 distinct senders.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst,
           account_to, "timestamp" AS t, amount_paid AS amount
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
      AND to_bank IS NOT NULL AND account_to IS NOT NULL
),
win AS (
    SELECT DISTINCT dst AS account_id, t,
           count(DISTINCT src) OVER w AS source_count,
           sum(amount) OVER w AS total_amount
    FROM tx
    WINDOW w AS (PARTITION BY dst ORDER BY t RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND CURRENT ROW)
)
SELECT 'fan_in_' || upper(substr(md5(account_id || '|' || strftime(t, '%Y-%m-%d %H:%M:%S') || '|10'), 1, 6)) AS alert_id,
       'fan_in' AS rule_name, account_id,
       t - INTERVAL 10 DAYS AS window_start, t AS window_end,
       source_count, total_amount,
       round_even(source_count / 8 * 100, 0) / 100 AS severity
FROM win WHERE source_count >= 8
