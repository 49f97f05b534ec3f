-- Intraday ratios, return volatility and volume features per symbol and trading day.
WITH r AS (
  SELECT symbol, trade_date, open, high, low, close, CAST(volume AS DOUBLE) AS v,
         ln(close / lag(close) OVER w) AS log_return, CAST(lag(volume) OVER w AS DOUBLE) AS pv
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
f AS (
  SELECT *,
         CASE WHEN count(log_return) OVER w5 = 5 THEN stddev_samp(log_return) OVER w5 END AS volatility_5d,
         CASE WHEN count(log_return) OVER w10 = 10 THEN stddev_samp(log_return) OVER w10 END AS volatility_10d,
         CASE WHEN count(log_return) OVER w20 = 20 THEN stddev_samp(log_return) OVER w20 END AS volatility_20d,
         CASE WHEN count(v) OVER w5 = 5 THEN avg(v) OVER w5 END AS volume_ma_5,
         CASE WHEN count(v) OVER w20 = 20 THEN avg(v) OVER w20 END AS volume_ma_20
  FROM r
  WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, trade_date,
       (high - low) / close AS high_low_ratio, (close - open) / open AS open_close_ratio,
       volatility_5d, volatility_10d, volatility_20d,
       CASE WHEN pv = 0 THEN NULL ELSE v / pv - 1 END AS volume_change,
       volume_ma_5, volume_ma_20,
       CASE WHEN volume_ma_5 = 0 THEN NULL ELSE v / volume_ma_5 END AS volume_ratio_5d,
       CASE WHEN volume_ma_20 = 0 THEN NULL ELSE v / volume_ma_20 END AS volume_ratio_20d,
       log_return * v AS price_volume_trend
FROM f
