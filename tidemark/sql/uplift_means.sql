-- Per metric over paired symbols: both means, mean difference and both relative changes.
SELECT metric, count(*) AS pairs, avg(base) AS baseline_mean, avg(new) AS sentiment_mean,
       avg(new - base) AS mean_diff,
       CASE WHEN avg(base) <> 0 THEN 100.0 * (avg(new) - avg(base)) / avg(base) END AS ratio_of_means_pct,
       avg(CASE WHEN base > 0 THEN 100.0 * (new - base) / base END) AS mean_of_ratios_pct
FROM paired_metrics GROUP BY metric
