-- Per-class precision, recall, F1 and support per run, with accuracy, macro and weighted rows.
WITH c AS (
  SELECT variant, symbol, count(*) AS n,
         count(*) FILTER (WHERE target = 1 AND pred = 1) AS tp,
         count(*) FILTER (WHERE target = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE target = 1 AND pred = 0) AS fn,
         count(*) FILTER (WHERE target = 0 AND pred = 0) AS tn
  FROM usable_forecasts GROUP BY variant, symbol),
k AS (
  SELECT variant, symbol, n, (tp + tn) / n AS acc,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0, tn + fp AS s0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1, tp + fn AS s1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM k)
SELECT variant, symbol, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT variant, symbol, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT variant, symbol, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT variant, symbol, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT variant, symbol, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f
