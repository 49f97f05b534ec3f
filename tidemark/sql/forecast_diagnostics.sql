-- Class shares, probability spread and a single-class flag per run.
SELECT variant, symbol, count(*) AS n,
       avg(pred) AS pred_up_share, avg(target) AS actual_up_share,
       avg(prob) AS prob_mean, stddev_pop(prob) AS prob_std,
       min(prob) AS prob_min, max(prob) AS prob_max,
       min(pred) = max(pred) AS single_class
FROM usable_forecasts GROUP BY variant, symbol
