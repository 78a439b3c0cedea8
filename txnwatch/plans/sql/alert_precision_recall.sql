-- The rolling fan-out rule over distinct accounts against labelled senders.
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
a AS (SELECT DISTINCT account_id FROM hits),
c AS (
    SELECT (SELECT count(*) FROM a) AS alerted, (SELECT count(*) FROM truth) AS truth_accounts,
           (SELECT count(*) FROM a JOIN truth USING (account_id)) AS hits
)
SELECT alerted, truth_accounts, hits, alerted - hits AS false_alarms, truth_accounts - hits AS misses,
       CASE WHEN alerted > 0 THEN hits / alerted ELSE 0 END AS precision,
       CASE WHEN truth_accounts > 0 THEN hits / truth_accounts ELSE 0 END AS recall
FROM c
