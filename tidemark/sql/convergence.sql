-- Best epoch and loss per variant over paired symbols, and the mean loss improvement.
SELECT 'baseline' AS variant, count(*) AS pairs, avg(baseline_epochs) AS mean_best_epoch,
       stddev_samp(baseline_epochs) AS sd_best_epoch, avg(baseline_loss) AS mean_loss,
       stddev_samp(baseline_loss) AS sd_loss, avg(baseline_loss - sentiment_loss) AS mean_loss_improvement
FROM comparison
UNION ALL
SELECT 'sentiment', count(*), avg(sentiment_epochs), stddev_samp(sentiment_epochs), avg(sentiment_loss),
       stddev_samp(sentiment_loss), avg(baseline_loss - sentiment_loss)
FROM comparison
