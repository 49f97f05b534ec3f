-- Quartiles, 1.5 IQR whiskers, outlier count and mean per variant and metric.
WITH l AS (
  SELECT variant, m.metric,
         CASE m.metric WHEN 'accuracy' THEN accuracy WHEN 'precision' THEN precision WHEN 'recall' THEN recall
                       WHEN 'f1_score' THEN f1_score ELSE loss END AS value
  FROM results, (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('loss')) m(metric)),
q AS (
  SELECT variant, metric, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3, avg(value) AS mean
  FROM l WHERE value IS NOT NULL GROUP BY variant, metric),
w AS (
  SELECT q.*, q3 - q1 AS iqr,
         (SELECT min(value) FROM l WHERE l.variant = q.variant AND l.metric = q.metric AND value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         (SELECT max(value) FROM l WHERE l.variant = q.variant AND l.metric = q.metric AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q)
SELECT variant, metric, n, q1, median, q3, iqr, whisker_low, whisker_high,
       (SELECT count(*) FROM l WHERE l.variant = w.variant AND l.metric = w.metric AND value IS NOT NULL
          AND (value < whisker_low OR value > whisker_high)) AS outliers,
       mean
FROM w
