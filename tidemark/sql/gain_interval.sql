-- Confidence interval (95%) for the mean rounded accuracy gain; the Student t quantile is found
-- by bisection on the finite series of its distribution function (integer degrees of freedom).
WITH RECURSIVE d AS (SELECT round(new - base, 12) AS d FROM paired_metrics WHERE metric = 'accuracy'),
m AS (SELECT count(d) AS n, avg(d) AS mean_diff, stddev_samp(d) AS sd FROM d),
search(it, lo, hi) AS (
  SELECT 0, CAST(0 AS DOUBLE), CAST(1000 AS DOUBLE)
  UNION ALL
  SELECT it + 1,
         CASE WHEN inside < 0.95 THEN (lo + hi) / 2 ELSE lo END,
         CASE WHEN inside < 0.95 THEN hi ELSE (lo + hi) / 2 END
  FROM (
    SELECT it, lo, hi, k, th,
           CASE WHEN k % 2 = 1 AND k = 1 THEN 2 * th / pi()
                WHEN k % 2 = 1 THEN 2 / pi() * (th + sin(th) * cos(th) *
                     list_sum(list_transform(range(0, CAST((k - 3) / 2 AS BIGINT) + 1),
                              lambda j: exp(j * ln(4) + 2 * lgamma(j + 1) - lgamma(2 * j + 2)) * pow(cos(th), 2 * j))))
                ELSE sin(th) * list_sum(list_transform(range(0, CAST((k - 2) / 2 AS BIGINT) + 1),
                              lambda j: exp(lgamma(2 * j + 1) - j * ln(4) - 2 * lgamma(j + 1)) * pow(cos(th), 2 * j))) END AS inside
    FROM (SELECT s.*, m.n - 1 AS k, atan(((s.lo + s.hi) / 2) / sqrt(m.n - 1)) AS th FROM search s, m WHERE m.n >= 2) x
  ) y
  WHERE it < 80),
c AS (SELECT (lo + hi) / 2 AS crit FROM search WHERE it = 80)
SELECT n, CAST(0.95 AS DOUBLE) AS level, mean_diff,
       CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN mean_diff ELSE mean_diff - (SELECT crit FROM c) * sd / sqrt(n) END AS lower,
       CASE WHEN n < 2 THEN NULL WHEN sd = 0 THEN mean_diff ELSE mean_diff + (SELECT crit FROM c) * sd / sqrt(n) END AS upper
FROM m
