-- Transfers of at least 1,000 answered by transfers back of at least 1,000 within three days.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst,
           account_to, "timestamp" AS t, amount_paid AS amount
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
      AND to_bank IS NOT NULL AND account_to IS NOT NULL
),
big AS (SELECT * FROM tx WHERE amount IS NOT NULL AND amount >= 1000),
legs AS (SELECT src, dst, t, max(amount) AS amount FROM big GROUP BY src, dst, t),
matched AS (
    SELECT l.src, l.dst, l.t, l.amount + sum(r.amount) AS cycle_amount
    FROM legs l JOIN big r ON r.src = l.dst AND r.dst = l.src AND r.t > l.t AND r.t <= l.t + INTERVAL 3 DAYS
    GROUP BY l.src, l.dst, l.t, l.amount
)
SELECT 'cycle_' || upper(substr(md5(src || '|' || dst || '|' || strftime(t, '%Y-%m-%d %H:%M:%S')), 1, 6)) AS alert_id,
       'cycle' AS rule_name, src AS account_id, dst AS cycle_partner,
       t AS window_start, t + INTERVAL 3 DAYS AS window_end,
       cycle_amount, round_even(cycle_amount / 1000000 * 100, 0) / 100 AS severity
FROM matched
