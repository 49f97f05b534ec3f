-- Mean polarity and confidence of scored articles per symbol and calendar day, gap-free.
WITH d AS (
  SELECT symbol, day, avg(polarity) AS avg_polarity, avg(confidence) AS avg_confidence,
         count(*) AS scored_articles
  FROM scored_news WHERE polarity IS NOT NULL GROUP BY symbol, day),
cal AS (
  SELECT symbol, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY symbol)
SELECT cal.symbol, cal.day,
       coalesce(avg_polarity, 0.0) AS avg_polarity,
       coalesce(avg_confidence, 0.0) AS avg_confidence,
       coalesce(scored_articles, 0) AS scored_articles
FROM cal LEFT JOIN d ON cal.symbol = d.symbol AND cal.day = d.day
