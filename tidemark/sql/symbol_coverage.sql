-- Symbols with clean bars, clean articles or both, and whether they can be processed.
WITH b AS (SELECT symbol, count(*) AS bar_days FROM clean_bars GROUP BY symbol),
     a AS (SELECT symbol, count(*) AS articles FROM clean_articles GROUP BY symbol)
SELECT coalesce(b.symbol, a.symbol) AS symbol,
       coalesce(bar_days, 0) AS bar_days,
       coalesce(articles, 0) AS articles,
       CASE WHEN coalesce(bar_days, 0) > 0 AND coalesce(articles, 0) > 0 THEN 'processed'
            WHEN coalesce(bar_days, 0) > 0 THEN 'skipped_no_news'
            ELSE 'skipped_no_bars' END AS status
FROM b FULL OUTER JOIN a ON b.symbol = a.symbol
