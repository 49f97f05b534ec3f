-- Twenty equal-width bins over the pooled accuracy, precision, recall and F1 differences.
WITH v AS (
  SELECT unnest([acc_diff, precision_diff, recall_diff, f1_diff]) AS v FROM comparison),
s AS (SELECT min(v) AS lo, max(v) AS hi, avg(v) AS pooled_mean, (max(v) - min(v)) / 20 AS width FROM v WHERE v IS NOT NULL),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * width AS bin_low, lo + b * width AS bin_high, hi, width, pooled_mean
         FROM s, range(1, 21) t(b) WHERE lo IS NOT NULL)
SELECT bin, bin_low, bin_high,
       (SELECT count(*) FROM v WHERE v IS NOT NULL AND (
          CASE WHEN width = 0 THEN bin = 1
               WHEN bin = 20 THEN v >= bin_low AND v <= hi
               ELSE v >= bin_low AND v < bin_high END)) AS count,
       pooled_mean
FROM bins
