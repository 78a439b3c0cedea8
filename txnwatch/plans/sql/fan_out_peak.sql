-- Senders with any qualifying five-day fan-out window, summarised over all of them.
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
peak AS (
    SELECT account_id, min(t) AS first_t, max(t) AS last_t,
           max(destination_count) AS destination_count, max(window_total) AS total_amount
    FROM hits GROUP BY account_id
)
SELECT 'fan_out_' || printf('%06d', row_number() OVER (ORDER BY account_id)) AS alert_id,
       'fan_out' AS rule_name, account_id, first_t AS window_start, last_t AS window_end,
       destination_count, total_amount,
       round(destination_count / 8 * 100) / 100 AS severity
FROM peak
