-- Per sender, outbound transfers of at least 1,000 paired with every return within three days.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst,
           account_to, "timestamp" AS t, amount_paid AS amount
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
      AND to_bank IS NOT NULL AND account_to IS NOT NULL
),
cy AS (
    SELECT o.src AS account_id, 'cycle' AS rule_name, count(*) AS cycle_count,
           round(sum(o.amount) / 1000000 * 100) / 100 AS severity
    FROM tx o JOIN tx r ON r.src = o.dst AND r.dst = o.src AND r.t > o.t AND r.t <= o.t + INTERVAL 3 DAYS
    WHERE o.amount >= 1000
    GROUP BY o.src
)
SELECT * FROM cy
