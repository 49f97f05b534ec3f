-- Pearson correlation of baseline accuracy and recall with the rounded accuracy gain.
WITH d AS (
  SELECT b.accuracy AS base_acc, b.recall AS base_recall, round(s.accuracy - b.accuracy, 12) AS d
  FROM (SELECT * FROM results WHERE variant = 'baseline') b
  JOIN (SELECT * FROM results WHERE variant = 'sentiment') s ON b.symbol = s.symbol),
g AS (
  SELECT count(*) AS n,
         CASE WHEN count(*) >= 2 AND stddev_samp(base_acc) * stddev_samp(d) > 0
              THEN covar_samp(base_acc, d) / (stddev_samp(base_acc) * stddev_samp(d)) END AS r_accuracy,
         CASE WHEN count(*) >= 2 AND stddev_samp(base_recall) * stddev_samp(d) > 0
              THEN covar_samp(base_recall, d) / (stddev_samp(base_recall) * stddev_samp(d)) END AS r_recall
  FROM d)
SELECT n, r_accuracy, r_recall,
       CASE WHEN r_accuracy < -0.3 THEN 'helps weaker baselines' WHEN r_accuracy > 0.3 THEN 'helps stronger baselines'
            WHEN r_accuracy IS NOT NULL THEN 'no strong relation' END AS band
FROM g
