-- Best and worst symbol per variant and metric (12-decimal comparison, ties to smaller symbol).
WITH l AS (
  SELECT variant, symbol, m.metric,
         CASE m.metric WHEN 'accuracy' THEN accuracy WHEN 'precision' THEN precision WHEN 'recall' THEN recall
                       WHEN 'f1_score' THEN f1_score ELSE loss END AS value
  FROM results, (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('loss')) m(metric))
SELECT variant, metric,
       arg_min(symbol, (-round(value, 12), symbol)) AS best_symbol,
       arg_min(value, (-round(value, 12), symbol)) AS best_value,
       arg_min(symbol, (round(value, 12), symbol)) AS worst_symbol,
       arg_min(value, (round(value, 12), symbol)) AS worst_value
FROM l WHERE value IS NOT NULL GROUP BY variant, metric
