-- Curated articles: the latest delivery of each article_id with a publication time in
-- [2018-01-01, 2024-01-01), its day, text and blank flag.
WITH ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY article_id) AS deliveries,
         row_number() OVER (
           PARTITION BY article_id
           ORDER BY ingested_at DESC, title ASC NULLS FIRST, description ASC NULLS FIRST,
                    source ASC NULLS FIRST, url ASC) AS rn
  FROM news_articles
  WHERE article_id IS NOT NULL
)
SELECT article_id, symbol, published_at, CAST(published_at AS DATE) AS day, title, description,
       source, url, ingested_at,
       coalesce(title, '') || ' ' || coalesce(description, '') AS full_text,
       NOT regexp_matches(coalesce(title, '') || ' ' || coalesce(description, ''),
                          '[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]') AS is_blank,
       deliveries
FROM ranked
WHERE rn = 1 AND published_at IS NOT NULL
  AND published_at >= TIMESTAMP '2018-01-01' AND published_at < TIMESTAMP '2024-01-01'
