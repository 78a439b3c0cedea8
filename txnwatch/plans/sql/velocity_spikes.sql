-- Sender days whose count beats the zero-filled 30-day baseline by more than three deviations.
WITH tx AS (
    SELECT CAST(from_bank AS VARCHAR) || ':' || account_from AS src, CAST("timestamp" AS DATE) AS d, amount_paid
    FROM transfers
    WHERE "timestamp" IS NOT NULL AND from_bank IS NOT NULL AND account_from IS NOT NULL
),
active AS (SELECT src, d, count(amount_paid) AS c FROM tx GROUP BY src, d),
spans AS (SELECT src, min(d) AS d0, max(d) AS d1 FROM active GROUP BY src),
calendar AS (
    SELECT s.src, CAST(g.d AS DATE) AS d
    FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.d0 AS TIMESTAMP), CAST(s.d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
),
filled AS (
    SELECT c.src, c.d, coalesce(a.c, 0) AS c FROM calendar c LEFT JOIN active a ON a.src = c.src AND a.d = c.d
),
based AS (
    SELECT src, d, c,
           count(*) OVER w AS n,
           CAST(sum(c) OVER w AS HUGEINT) AS s,
           CAST(sum(c * c) OVER w AS HUGEINT) AS q
    FROM filled
    WINDOW w AS (PARTITION BY src ORDER BY d ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
),
spikes AS (
    SELECT *, s / n AS mean, sqrt((n * q - s * s) / (n * (n - 1))) AS sd
    FROM based
    WHERE n >= 3 AND n * q - s * s > 0 AND n * c - s > 0
      AND (n * c - s) * (n * c - s) * (n - 1) > 9 * n * (n * q - s * s)
)
SELECT 'vel_' || upper(substr(md5(src || '|' || strftime(d, '%Y-%m-%d') || ' 00:00:00'), 1, 6)) AS alert_id,
       'velocity' AS rule_name, src AS account_id, CAST(d AS TIMESTAMP) AS spike_date,
       CAST(c AS BIGINT) AS daily_count,
       round_even(mean * 100, 0) / 100 AS baseline_mean,
       round_even(sd * 100, 0) / 100 AS baseline_std,
       round_even((c - mean) / sd * 100, 0) / 100 AS severity
FROM spikes
