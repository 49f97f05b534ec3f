-- (symbol, metric, base, new) over symbols with both variants.
SELECT b.symbol, m.metric,
       CASE m.metric WHEN 'accuracy' THEN b.accuracy WHEN 'precision' THEN b.precision
                     WHEN 'recall' THEN b.recall WHEN 'f1_score' THEN b.f1_score ELSE b.loss END AS base,
       CASE m.metric WHEN 'accuracy' THEN s.accuracy WHEN 'precision' THEN s.precision
                     WHEN 'recall' THEN s.recall WHEN 'f1_score' THEN s.f1_score ELSE s.loss END AS new
FROM (SELECT * FROM results WHERE variant = 'baseline') b
JOIN (SELECT * FROM results WHERE variant = 'sentiment') s ON b.symbol = s.symbol,
     (VALUES ('accuracy'), ('precision'), ('recall'), ('f1_score'), ('loss')) m(metric)
