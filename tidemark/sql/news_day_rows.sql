-- Merged trading days that carry news, with the close, article count and sentiment.
SELECT symbol, trade_date, close, news_article_count, avg_polarity, momentum_3d
FROM merged_rows WHERE news_article_count > 0
