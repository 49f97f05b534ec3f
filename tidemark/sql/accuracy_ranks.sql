-- Accuracy ranks of paired symbols under both variants and the move between them.
WITH p AS (
  SELECT b.symbol, b.accuracy AS ba, s.accuracy AS sa
  FROM (SELECT * FROM results WHERE variant = 'baseline') b
  JOIN (SELECT * FROM results WHERE variant = 'sentiment') s ON b.symbol = s.symbol),
r AS (
  SELECT symbol,
         CAST(row_number() OVER (ORDER BY round(ba, 12) DESC, symbol) AS INTEGER) AS baseline_rank,
         CAST(row_number() OVER (ORDER BY round(sa, 12) DESC, symbol) AS INTEGER) AS sentiment_rank
  FROM p)
SELECT symbol, baseline_rank, sentiment_rank, baseline_rank - sentiment_rank AS shift,
       CASE WHEN baseline_rank > sentiment_rank THEN 'up' WHEN baseline_rank < sentiment_rank THEN 'down'
            ELSE 'same' END AS direction
FROM r
