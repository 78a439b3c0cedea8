-- Combined screen alerts per rule.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst,
           account_to, "timestamp" AS t, amount_paid AS amount
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
      AND to_bank IS NOT NULL AND account_to IS NOT NULL
),
keyed AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src,
           CAST(to_bank AS VARCHAR) || ':' || account_to AS dst
    FROM transfers
    WHERE from_bank IS NOT NULL AND account_from IS NOT NULL AND to_bank IS NOT NULL AND account_to IS NOT NULL
),
fo AS (
    SELECT src AS account_id, 'fan_out' AS rule_name, count(DISTINCT dst) AS destination_count,
           round(count(DISTINCT dst) / 8 * 100) / 100 AS severity
    FROM keyed GROUP BY src HAVING count(DISTINCT dst) >= 8
),
fi AS (
    SELECT dst AS account_id, 'fan_in' AS rule_name, count(DISTINCT src) AS source_count,
           round(count(DISTINCT src) / 8 * 100) / 100 AS severity
    FROM keyed GROUP BY dst HAVING count(DISTINCT src) >= 8
),
cy AS (
    SELECT o.src AS account_id, 'cycle' AS rule_name, count(*) AS cycle_count,
           round(sum(o.amount) / 1000000 * 100) / 100 AS severity
    FROM tx o JOIN tx r ON r.src = o.dst AND r.dst = o.src AND r.t > o.t AND r.t <= o.t + INTERVAL 3 DAYS
    WHERE o.amount >= 1000
    GROUP BY o.src
),
daily AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src, CAST("timestamp" AS DATE) AS d, count(*) AS c
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
    GROUP BY 1, 2
),
based AS (
    SELECT src, d, c,
           count(*) OVER w AS n,
           CAST(coalesce(sum(c) OVER w, 0) AS HUGEINT) AS s,
           CAST(coalesce(sum(c * c) OVER w, 0) AS HUGEINT) AS q,
           avg(c) OVER w AS mean,
           stddev_samp(c) OVER w AS sd
    FROM daily
    WINDOW w AS (PARTITION BY src ORDER BY d RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
scored AS (
    SELECT src, c,
           CASE WHEN n >= 2 AND sd > 0 THEN (c - mean) / sd END AS z,
           n >= 2 AND n * q - s * s > 0 AND n * c - s >= 0
             AND (n * c - s) * (n * c - s) * (n - 1) >= 9 * n * (n * q - s * s) AS hit
    FROM based
),
vl AS (
    SELECT src AS account_id, 'velocity' AS rule_name, max(c) AS peak_count,
           round(max(z) * 100) / 100 AS severity
    FROM scored GROUP BY src HAVING bool_or(hit)
),
stacked AS (
    SELECT rule_name FROM fo UNION ALL SELECT rule_name FROM fi
    UNION ALL SELECT rule_name FROM cy UNION ALL SELECT rule_name FROM vl
),
rules AS (SELECT unnest(['fan_out', 'fan_in', 'cycle', 'velocity']) AS rule_name)
SELECT r.rule_name, count(s.rule_name) AS alert_count
FROM rules r LEFT JOIN stacked s ON s.rule_name = r.rule_name
GROUP BY r.rule_name
