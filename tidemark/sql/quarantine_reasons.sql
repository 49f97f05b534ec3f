-- Keys per validation outcome of their latest delivery, for bars and articles.
WITH bars AS (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, trade_date
           ORDER BY loaded_at DESC,
                    CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE 1 END DESC,
                    CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE close END DESC,
                    CASE WHEN volume IS NULL THEN 0 ELSE 1 END DESC,
                    coalesce(volume, 0) DESC,
                    CASE WHEN open IS NULL OR isnan(open) THEN 0 ELSE 1 END DESC,
                    CASE WHEN open IS NULL OR isnan(open) THEN 0 ELSE open END DESC,
                    CASE WHEN high IS NULL OR isnan(high) THEN 0 ELSE 1 END DESC,
                    CASE WHEN high IS NULL OR isnan(high) THEN 0 ELSE high END DESC,
                    CASE WHEN low IS NULL OR isnan(low) THEN 0 ELSE 1 END DESC,
                    CASE WHEN low IS NULL OR isnan(low) THEN 0 ELSE low END DESC) AS rn
  FROM daily_bars),
arts AS (
  SELECT *, row_number() OVER (
           PARTITION BY article_id
           ORDER BY ingested_at DESC, title ASC NULLS FIRST, description ASC NULLS FIRST) AS rn
  FROM news_articles)
SELECT 'daily_bars' AS table_name,
       CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                 OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'missing_price'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
            ELSE 'valid' END AS reason,
       count(*) AS keys
FROM bars WHERE rn = 1 GROUP BY ALL
UNION ALL
SELECT 'news_articles',
       CASE WHEN published_at IS NULL THEN 'missing_published_at'
            WHEN published_at < TIMESTAMP '2018-01-01' OR published_at >= TIMESTAMP '2024-01-01'
                 THEN 'out_of_range_published_at'
            ELSE 'valid' END,
       count(*)
FROM arts WHERE rn = 1 GROUP BY ALL
