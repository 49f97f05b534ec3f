-- Per sector: gain mean and spread, symbol count and both mean accuracies, rounded as reported.
WITH g AS (
  SELECT sector, count(*) AS stock_count,
         round_even(avg(acc_diff), 4) AS avg_improvement,
         round_even(stddev_samp(acc_diff), 4) AS std_improvement,
         round_even(avg(baseline_acc), 4) AS avg_baseline,
         round_even(avg(sentiment_acc), 4) AS avg_sentiment
  FROM comparison WHERE sector IS NOT NULL GROUP BY sector)
SELECT *, CASE WHEN avg_baseline <> 0 THEN round_even(100.0 * avg_improvement / avg_baseline, 2) END AS improvement_pct
FROM g
