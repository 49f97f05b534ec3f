-- One training-log row per (variant, symbol, epoch): the latest logged.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY variant, symbol, epoch
           ORDER BY logged_at DESC,
                    CASE WHEN val_acc IS NULL OR isnan(val_acc) THEN 0 ELSE 1 END DESC,
                    CASE WHEN val_acc IS NULL OR isnan(val_acc) THEN 0 ELSE val_acc END DESC,
                    CASE WHEN val_loss IS NULL OR isnan(val_loss) THEN 0 ELSE 1 END DESC,
                    CASE WHEN val_loss IS NULL OR isnan(val_loss) THEN 0 ELSE val_loss END ASC) AS rn
  FROM training_log) WHERE rn = 1
