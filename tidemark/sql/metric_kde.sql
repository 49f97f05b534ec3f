-- Gaussian kernel density per variant and metric on a 100-point grid (bandwidth s * n^(-1/5)).
WITH l AS (
  SELECT variant, m.metric,
         CASE m.metric WHEN 'accuracy' THEN accuracy WHEN 'precision' THEN precision WHEN 'recall' THEN recall
                       WHEN 'f1_score' THEN f1_score ELSE loss END AS value
  FROM results, (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('loss')) m(metric)),
s AS (
  SELECT variant, metric, count(value) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
  FROM l WHERE value IS NOT NULL GROUP BY variant, metric),
g AS (
  SELECT variant, metric, n, sd * pow(n, -0.2) AS h, CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 99 AS x
  FROM s, range(100) t(k) WHERE n >= 2 AND sd > 0)
SELECT g.variant, g.metric, g.point, g.x,
       sum(exp(-((g.x - l.value) / g.h) * ((g.x - l.value) / g.h) / 2) / (g.h * sqrt(2 * pi()))) / any_value(g.n) AS density
FROM g JOIN l ON g.variant = l.variant AND g.metric = l.metric AND l.value IS NOT NULL
GROUP BY g.variant, g.metric, g.point, g.x
