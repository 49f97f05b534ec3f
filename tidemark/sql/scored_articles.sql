-- Non-blank clean articles with their latest classifier output and signed polarity.
WITH s AS (
  SELECT *, row_number() OVER (
           PARTITION BY article_id
           ORDER BY scored_at DESC,
                    CASE WHEN confidence IS NULL OR isnan(confidence) THEN 0 ELSE 1 END DESC,
                    CASE WHEN confidence IS NULL OR isnan(confidence) THEN 0 ELSE confidence END DESC,
                    label ASC NULLS FIRST, model ASC NULLS FIRST) AS rn
  FROM article_scores),
latest AS (
  SELECT article_id, label, confidence FROM s
  WHERE rn = 1 AND label IS NOT NULL AND confidence IS NOT NULL AND NOT isnan(confidence))
SELECT a.article_id, a.symbol, a.day, a.full_text, l.label, l.confidence,
       CASE WHEN l.label IS NULL THEN NULL
            WHEN l.label = 'positive' THEN l.confidence
            WHEN l.label = 'negative' THEN -l.confidence
            ELSE 0.0 END AS polarity
FROM clean_articles a LEFT JOIN latest l ON a.article_id = l.article_id
WHERE NOT a.is_blank
