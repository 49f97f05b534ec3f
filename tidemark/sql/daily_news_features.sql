-- The six daily news features per symbol on its gap-free calendar.
WITH c AS (SELECT symbol, day, count(*) AS n FROM clean_articles GROUP BY symbol, day),
j AS (
  SELECT s.symbol, s.day, s.avg_polarity, s.avg_confidence, coalesce(c.n, 0) AS news_article_count
  FROM daily_sentiment s LEFT JOIN c ON s.symbol = c.symbol AND s.day = c.day)
SELECT symbol, day, avg_polarity, avg_confidence, news_article_count,
       coalesce(avg_polarity - lag(avg_polarity) OVER w, 0.0) AS sentiment_change,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
            THEN avg(avg_polarity) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) ELSE 0.0 END AS momentum_3d,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
            THEN avg(avg_polarity) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) ELSE 0.0 END AS momentum_5d
FROM j
WINDOW w AS (PARTITION BY symbol ORDER BY day)
