-- The latest forecast per (variant, symbol, target_date) with a probability and an outcome.
SELECT variant, symbol, target_date, prob_up AS prob, actual AS target,
       CASE WHEN prob_up > 0.5 THEN 1 ELSE 0 END AS pred
FROM (SELECT *, row_number() OVER (PARTITION BY variant, symbol, target_date
                                   ORDER BY scored_at DESC, forecast_id DESC) AS rn
      FROM forecasts)
WHERE rn = 1 AND prob_up IS NOT NULL AND NOT isnan(prob_up) AND actual IS NOT NULL
