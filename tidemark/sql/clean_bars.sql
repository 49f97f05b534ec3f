-- Curated bars: the latest delivery of each (symbol, trade_date), kept when its prices are
-- present, not NaN and positive and its volume is present and not negative.
WITH ranked AS (
  SELECT *,
         count(*) OVER (PARTITION BY symbol, trade_date) AS deliveries,
         row_number() OVER (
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
  FROM daily_bars
  WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
)
SELECT symbol, trade_date, open, high, low, close, volume, loaded_at, deliveries
FROM ranked
WHERE rn = 1
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0
  AND volume IS NOT NULL AND volume >= 0
