-- Every chain of three transfers that ends at its sender within three days, then one row per chain of accounts.
WITH legs AS (
  SELECT DISTINCT from_bank || ':' || account_from AS src, to_bank || ':' || account_to AS dst, "timestamp" AS t, amount_paid AS amount
  FROM transfers
  WHERE amount_paid >= 1000 AND "timestamp" IS NOT NULL
), cycles AS (
  SELECT x.src AS a, x.dst AS b, y.dst AS c, x.t AS t1, z.t AS t3, z.amount
  FROM legs x
  JOIN legs y ON y.src = x.dst AND y.t > x.t AND y.t <= x.t + INTERVAL 3 DAY
  JOIN legs z ON z.src = y.dst AND z.dst = x.src AND z.t > y.t AND z.t <= x.t + INTERVAL 3 DAY
  WHERE x.src <> x.dst AND y.src <> y.dst AND y.dst <> x.src
), firsts AS (
  SELECT a, b, c, min(t1) AS t1, max(amount) AS amount FROM cycles GROUP BY ALL
)
SELECT a AS account_id, b AS first_partner, c AS second_partner, f.t1 AS window_start, min(cycles.t3) AS window_end,
       any_value(f.amount) AS returned_amount
FROM firsts f JOIN cycles USING (a, b, c)
WHERE cycles.t1 = f.t1
GROUP BY a, b, c, f.t1
