-- Per-class histogram of positive paid amounts over each class's own range, 50 bins.
WITH rows AS (SELECT is_laundering, amount_paid AS x FROM transfers WHERE amount_paid > 0),
bounds AS (
    SELECT is_laundering, count(*) AS n,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM rows GROUP BY is_laundering
),
b AS (SELECT *, (hi - lo) / 50 AS width FROM bounds),
binned AS (
    SELECT r.is_laundering, CAST(least(floor((r.x - b.lo) / b.width), 49) AS INTEGER) AS bin, count(*) AS count
    FROM rows r JOIN b USING (is_laundering) GROUP BY 1, 2
),
grid AS (SELECT b.*, CAST(g.bin AS INTEGER) AS bin FROM b, range(0, 50) g(bin))
SELECT grid.is_laundering, grid.bin, grid.lo + grid.bin * grid.width AS bin_start,
       grid.lo + (grid.bin + 1) * grid.width AS bin_end, coalesce(binned.count, 0) AS count,
       coalesce(binned.count, 0) / (grid.n * grid.width) AS density
FROM grid LEFT JOIN binned ON binned.is_laundering = grid.is_laundering AND binned.bin = grid.bin
