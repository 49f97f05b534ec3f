-- Per sentiment result: the same symbol's baseline accuracy and the improvement.
SELECT s.symbol, b.accuracy AS baseline_accuracy, s.accuracy AS sentiment_accuracy,
       s.accuracy - b.accuracy AS improvement,
       CASE WHEN b.accuracy > 0 THEN 100.0 * (s.accuracy - b.accuracy) / b.accuracy
            WHEN b.accuracy = 0 THEN 0.0 END AS improvement_pct
FROM (SELECT * FROM results WHERE variant = 'sentiment') s
LEFT JOIN (SELECT * FROM results WHERE variant = 'baseline') b ON s.symbol = b.symbol
