-- Moving averages, RSI and Bollinger bands per symbol and trading day (no exponential averages).
WITH d AS (
  SELECT symbol, trade_date, close,
         coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0.0) AS delta
  FROM clean_bars),
r AS (
  SELECT *,
         CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
         CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
         CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd_20,
         CASE WHEN count(delta) OVER w14 = 14 THEN avg(greatest(delta, 0.0)) OVER w14 END AS g,
         CASE WHEN count(delta) OVER w14 = 14 THEN avg(greatest(-delta, 0.0)) OVER w14 END AS l
  FROM d
  WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date, sma_5, sma_10, sma_20,
       close / sma_5 - 1 AS price_to_sma_5, close / sma_20 - 1 AS price_to_sma_20,
       CASE WHEN g + l = 0 THEN NULL ELSE 100 * g / (g + l) END AS rsi_14,
       sma_20 + 2 * sd_20 AS bollinger_upper, sma_20 - 2 * sd_20 AS bollinger_lower, sma_20 AS bollinger_mid,
       (4 * sd_20) / sma_20 AS bollinger_width,
       CASE WHEN sd_20 = 0 THEN NULL ELSE (close - (sma_20 - 2 * sd_20)) / (4 * sd_20) END AS bollinger_position
FROM r
