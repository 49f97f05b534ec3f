-- Long-form metric-by-symbol matrix of sentiment-minus-baseline differences.
SELECT m.metric, c.symbol,
       CASE m.metric WHEN 'accuracy' THEN acc_diff WHEN 'precision' THEN precision_diff
                     WHEN 'recall' THEN recall_diff WHEN 'f1_score' THEN f1_diff ELSE loss_diff END AS diff
FROM comparison c, (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('loss')) m(metric)
