-- Labelled rate just below and just above the 10,000 reporting threshold.
SELECT CASE WHEN amount_paid BETWEEN 9000 AND 9999 THEN '$9000-$9999'
            WHEN amount_paid BETWEEN 10000 AND 10500 THEN '$10000-$10500'
            ELSE 'other' END AS amount_band,
       count(*) AS count, count(*) FILTER (WHERE is_laundering = 1) AS laundering_count,
       (count(*) FILTER (WHERE is_laundering = 1)) * 100.0 / count(*) AS laundering_rate_pct
FROM transfers WHERE amount_paid BETWEEN 9000 AND 10500 GROUP BY 1
