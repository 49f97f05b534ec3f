-- Log returns, lagged returns, multi-day price changes and the next-day label per symbol.
WITH r AS (
  SELECT symbol, trade_date, close,
         ln(close / lag(close) OVER w) AS log_return,
         lag(close, 5) OVER w AS c5, lag(close, 10) OVER w AS c10, lag(close, 20) OVER w AS c20
  FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT symbol, trade_date, log_return,
       lag(log_return, 1) OVER w AS return_lag_1, lag(log_return, 2) OVER w AS return_lag_2,
       lag(log_return, 3) OVER w AS return_lag_3, lag(log_return, 5) OVER w AS return_lag_5,
       close / c5 - 1 AS price_change_5d, close / c10 - 1 AS price_change_10d, close / c20 - 1 AS price_change_20d,
       CASE WHEN lead(log_return) OVER w IS NULL THEN NULL WHEN lead(log_return) OVER w > 0 THEN 1 ELSE 0 END AS target
FROM r WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
