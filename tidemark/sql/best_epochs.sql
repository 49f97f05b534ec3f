-- First epoch with the highest validation accuracy and first with the lowest loss, per run.
SELECT variant, symbol,
       count(DISTINCT epoch) AS epochs,
       arg_min(epoch, (-val_acc, epoch)) FILTER (WHERE val_acc IS NOT NULL AND NOT isnan(val_acc)) AS best_epoch_acc,
       max(val_acc) FILTER (WHERE val_acc IS NOT NULL AND NOT isnan(val_acc)) AS best_val_acc,
       arg_min(epoch, (val_loss, epoch)) FILTER (WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)) AS best_epoch_loss,
       min(val_loss) FILTER (WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)) AS best_val_loss
FROM latest_epochs
GROUP BY variant, symbol
