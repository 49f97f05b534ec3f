-- Both variants side by side per symbol with sector, sizes, metrics, epochs and differences.
SELECT b.symbol, l.sector, b.train_samples, b.test_samples,
       b.accuracy AS baseline_acc, b.precision AS baseline_precision, b.recall AS baseline_recall,
       b.f1_score AS baseline_f1, b.loss AS baseline_loss, b.best_epoch AS baseline_epochs,
       s.accuracy AS sentiment_acc, s.precision AS sentiment_precision, s.recall AS sentiment_recall,
       s.f1_score AS sentiment_f1, s.loss AS sentiment_loss, s.best_epoch AS sentiment_epochs,
       s.accuracy - b.accuracy AS acc_diff, s.precision - b.precision AS precision_diff,
       s.recall - b.recall AS recall_diff, s.f1_score - b.f1_score AS f1_diff, s.loss - b.loss AS loss_diff
FROM (SELECT * FROM results WHERE variant = 'baseline') b
JOIN (SELECT * FROM results WHERE variant = 'sentiment') s ON b.symbol = s.symbol
LEFT JOIN listings l ON b.symbol = l.symbol
