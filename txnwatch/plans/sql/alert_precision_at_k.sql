-- Precision of the first k rolling fan-out alerts by severity, over distinct accounts.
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
truth AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS account_id
    FROM transfers WHERE from_bank IS NOT NULL AND account_from IS NOT NULL
    GROUP BY 1 HAVING count(*) FILTER (WHERE is_laundering = 1) > 0
),
peak AS (
    SELECT account_id, round(max(destination_count) / 8 * 100) / 100 AS severity FROM hits GROUP BY account_id
),
ranked AS (SELECT account_id, row_number() OVER (ORDER BY severity DESC, account_id) AS pos FROM peak),
ks AS (SELECT unnest([50, 100, 500, 1000]) AS k)
SELECT CAST(ks.k AS INTEGER) AS k, count(r.account_id) AS accounts, count(t.account_id) AS hits,
       CASE WHEN count(r.account_id) > 0 THEN count(t.account_id) / count(r.account_id) ELSE 0 END AS precision
FROM ks LEFT JOIN ranked r ON r.pos <= ks.k LEFT JOIN truth t ON t.account_id = r.account_id
GROUP BY ks.k
