-- Price change from each scored article's publication to the first candle an hour or more later.
WITH latest AS (
  SELECT symbol, candle_start, open, row_number() OVER (
           PARTITION BY symbol, candle_start
           ORDER BY loaded_at DESC, CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST) AS rn
  FROM candles
), prices AS (
  SELECT symbol, candle_start, open AS price FROM latest WHERE rn = 1 AND open > 0 AND NOT isnan(open)
), scored AS (
  SELECT s.article_id, s.symbol, a.published_at, s.label, s.polarity
  FROM scored_news s JOIN clean_articles a ON s.article_id = a.article_id
  WHERE s.label IS NOT NULL
), opened AS (
  SELECT s.*, p.price AS price_before
  FROM scored s ASOF JOIN prices p ON s.symbol = p.symbol AND s.published_at >= p.candle_start
)
SELECT o.article_id, o.symbol, o.published_at, o.label, o.polarity, o.price_before, p.price AS price_after,
       p.price / o.price_before - 1 AS reaction
FROM opened o ASOF JOIN prices p
  ON o.symbol = p.symbol AND o.published_at + INTERVAL 60 MINUTE <= p.candle_start
