-- Senders with an active day at least three deviations above their previous 30 days' active days.
WITH daily AS (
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
)
SELECT * FROM vl
