-- Count and share of each label value.
SELECT is_laundering, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM transfers GROUP BY is_laundering
