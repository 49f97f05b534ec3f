-- Keys of the merged table with the close, the label and the news columns of that exact date.
SELECT f.symbol, f.trade_date, b.close, f.target,
       coalesce(n.avg_polarity, 0.0) AS avg_polarity, coalesce(n.avg_confidence, 0.0) AS avg_confidence,
       coalesce(n.news_article_count, 0) AS news_article_count,
       coalesce(n.sentiment_change, 0.0) AS sentiment_change,
       coalesce(n.momentum_3d, 0.0) AS momentum_3d, coalesce(n.momentum_5d, 0.0) AS momentum_5d
FROM feature_rows f
JOIN clean_bars b USING (symbol, trade_date)
LEFT JOIN news_features n ON n.symbol = f.symbol AND n.day = f.trade_date
