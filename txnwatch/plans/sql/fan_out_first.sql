-- Each sender's earliest trailing five-day window with 8 destinations and 50,000 paid.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst,
           account_to, "timestamp" AS t, amount_paid AS amount
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
      AND to_bank IS NOT NULL AND account_to IS NOT NULL
),
win AS (
    SELECT src AS account_id, t,
           count(DISTINCT account_to) OVER w AS destination_count,
           sum(amount) OVER w AS window_total
    FROM tx
    WINDOW w AS (PARTITION BY src ORDER BY t RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND CURRENT ROW)
),
hits AS (SELECT * FROM win WHERE destination_count >= 8 AND window_total >= 50000),
firsts AS (
    SELECT account_id, t, destination_count, window_total,
           row_number() OVER (PARTITION BY account_id ORDER BY t, destination_count, window_total) AS k
    FROM hits
)
SELECT 'fan_out_' || printf('%06d', row_number() OVER (ORDER BY account_id) - 1) AS alert_id,
       'fan_out' AS rule_name, account_id,
       t - INTERVAL 5 DAYS AS window_start, t AS window_end,
       destination_count, window_total AS total_amount,
       round_even(destination_count / 8 * 100, 0) / 100 AS severity
FROM firsts WHERE k = 1
