-- Daily bars rebuilt from clean candles, compared with the delivered daily bars.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, candle_start
           ORDER BY loaded_at DESC,
                    CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST, volume DESC NULLS LAST,
                    CASE WHEN isnan(open) THEN NULL ELSE open END DESC NULLS LAST,
                    CASE WHEN isnan(high) THEN NULL ELSE high END DESC NULLS LAST,
                    CASE WHEN isnan(low) THEN NULL ELSE low END DESC NULLS LAST) AS rn
  FROM candles
  WHERE symbol IS NOT NULL AND candle_start IS NOT NULL
), days AS (
  SELECT symbol, CAST(candle_start AS DATE) AS trade_date, count(*) AS candles,
         arg_min(open, candle_start) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, candle_start) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM ranked
  WHERE rn = 1 AND volume >= 0
    AND open > 0 AND high > 0 AND low > 0 AND close > 0
    AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
  GROUP BY ALL
), compared AS (
  SELECT coalesce(d.symbol, b.symbol) AS symbol, coalesce(d.trade_date, b.trade_date) AS trade_date,
         coalesce(d.candles, 0) AS candles, d.open, d.high, d.low, d.close, d.volume,
         b.symbol IS NOT NULL AS has_bar,
         list_filter([CASE WHEN d.open <> b.open THEN 'open' END, CASE WHEN d.high <> b.high THEN 'high' END,
                      CASE WHEN d.low <> b.low THEN 'low' END, CASE WHEN d.close <> b.close THEN 'close' END,
                      CASE WHEN d.volume <> b.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS differs
  FROM days d
  FULL JOIN (SELECT * FROM clean_bars
             WHERE trade_date BETWEEN (SELECT min(trade_date) FROM days) AND (SELECT max(trade_date) FROM days)) b
    ON d.symbol = b.symbol AND d.trade_date = b.trade_date
)
SELECT symbol, trade_date, candles, open, high, low, close, volume, differs,
       CASE WHEN candles = 0 THEN 'no_candles' WHEN NOT has_bar THEN 'no_bar'
            WHEN len(differs) = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM compared
