-- Least-squares line of the rounded accuracy gain on baseline accuracy over a 100-point grid.
WITH d AS (SELECT base AS x, round(new - base, 12) AS y FROM paired_metrics WHERE metric = 'accuracy'),
g AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM d)
SELECT CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 99 AS x, intercept + slope * (lo + k * (hi - lo) / 99) AS y,
       slope, intercept
FROM g, range(100) t(k)
WHERE n >= 2 AND hi > lo
