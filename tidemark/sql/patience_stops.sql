-- Epoch where each logged run should have stopped under the patience rule, and the log's status.
WITH a AS (
  SELECT variant, symbol, epoch, val_acc,
         row_number() OVER (PARTITION BY variant, symbol ORDER BY epoch) AS i,
         greatest(coalesce(max(val_acc) OVER (PARTITION BY variant, symbol ORDER BY epoch
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0), 0.0) AS prev_best
  FROM latest_epochs WHERE val_acc IS NOT NULL AND NOT isnan(val_acc)),
g AS (
  SELECT *, max(CASE WHEN val_acc > prev_best THEN i END) OVER (PARTITION BY variant, symbol ORDER BY epoch
                                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_gain
  FROM a),
s AS (
  SELECT variant, symbol, min(epoch) AS stop_epoch FROM g
  WHERE i - coalesce(last_gain, 0) >= CASE WHEN variant = 'baseline' THEN 10 ELSE 20 END
  GROUP BY variant, symbol),
l AS (SELECT variant, symbol, max(epoch) AS last_epoch FROM latest_epochs GROUP BY variant, symbol)
SELECT l.variant, l.symbol, CAST(CASE WHEN l.variant = 'baseline' THEN 10 ELSE 20 END AS INTEGER) AS patience,
       CAST(s.stop_epoch AS INTEGER) AS stop_epoch, CAST(l.last_epoch AS INTEGER) AS last_epoch,
       CASE WHEN s.stop_epoch = l.last_epoch THEN 'stopped' WHEN s.stop_epoch < l.last_epoch THEN 'ran_past'
            WHEN s.stop_epoch IS NULL AND l.last_epoch < 50 THEN 'short' ELSE 'max_epochs' END AS status
FROM l LEFT JOIN s ON l.variant = s.variant AND l.symbol = s.symbol
