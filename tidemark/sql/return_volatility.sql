-- Daily log return, 20-day sample volatility of returns and next-day direction per symbol.
WITH r AS (
  SELECT symbol, trade_date,
         ln(close / lag(close) OVER w) AS log_return
  FROM clean_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), v AS (
  SELECT *,
         CASE WHEN count(log_return) OVER (PARTITION BY symbol ORDER BY trade_date
                                           ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
              THEN stddev_samp(log_return) OVER (PARTITION BY symbol ORDER BY trade_date
                                                 ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility_20d,
         lead(log_return) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_r
  FROM r
)
SELECT symbol, trade_date, log_return, volatility_20d,
       CASE WHEN next_r IS NULL THEN NULL WHEN next_r > 0 THEN 1 ELSE 0 END AS target
FROM v
WHERE log_return IS NOT NULL AND volatility_20d IS NOT NULL
