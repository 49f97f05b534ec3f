-- Metrics per variant and symbol from usable forecasts, with logged best epoch and sizes.
WITH c AS (
  SELECT variant, symbol, count(*) AS n,
         count(*) FILTER (WHERE target = 1 AND pred = 1) AS tp,
         count(*) FILTER (WHERE target = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE target = 1 AND pred = 0) AS fn,
         count(*) FILTER (WHERE target = 0 AND pred = 0) AS tn,
         avg(-CASE WHEN (CASE WHEN target = 1 THEN prob ELSE 1 - prob END) > 0
                   THEN greatest(ln(CASE WHEN target = 1 THEN prob ELSE 1 - prob END), -100.0)
                   ELSE -100.0 END) AS loss
  FROM usable_forecasts GROUP BY variant, symbol),
r AS (SELECT variant, symbol, max(train_rows) AS train_samples FROM training_log GROUP BY variant, symbol)
SELECT c.variant, c.symbol,
       (tp + tn) / n AS accuracy, loss,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_score,
       CAST(r.train_samples AS BIGINT) AS train_samples, n AS test_samples,
       b.best_epoch_acc AS best_epoch
FROM c LEFT JOIN best_epochs b ON c.variant = b.variant AND c.symbol = b.symbol
       LEFT JOIN r ON c.variant = r.variant AND c.symbol = r.symbol
