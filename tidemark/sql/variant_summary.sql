-- Per variant: mean metrics over symbols, accuracy spread and sample totals.
SELECT variant, count(*) AS symbols, avg(accuracy) AS mean_accuracy, avg(precision) AS mean_precision,
       avg(recall) AS mean_recall, avg(f1_score) AS mean_f1, avg(loss) AS mean_loss,
       stddev_samp(accuracy) AS std_accuracy,
       CAST(sum(train_samples) AS BIGINT) AS total_train_samples,
       CAST(sum(test_samples) AS BIGINT) AS total_test_samples,
       avg(best_epoch) AS mean_best_epoch
FROM results GROUP BY variant
