-- Daily value of a portfolio that follows each variant's forecasts, against holding every forecast symbol.
WITH issued AS (
  SELECT *, row_number() OVER (PARTITION BY variant, symbol, target_date
                               ORDER BY scored_at DESC, forecast_id DESC) AS rn
  FROM forecasts
  WHERE CAST(scored_at AT TIME ZONE 'UTC' AS DATE) <= target_date
), moves AS (
  SELECT symbol, trade_date, lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) / close - 1 AS r
  FROM clean_bars
), days AS (
  SELECT i.variant, i.target_date, count(*) AS symbols, count_if(i.prob_up > 0.5) AS positions,
         coalesce(avg(m.r) FILTER (i.prob_up > 0.5), 0) AS strategy_return, avg(m.r) AS market_return
  FROM issued i JOIN moves m ON i.symbol = m.symbol AND i.target_date = m.trade_date
  WHERE i.rn = 1 AND i.prob_up IS NOT NULL AND NOT isnan(i.prob_up) AND m.r IS NOT NULL
  GROUP BY ALL
), valued AS (
  SELECT *, product(1 + strategy_return) OVER w AS strategy_value, product(1 + market_return) OVER w AS market_value
  FROM days WINDOW w AS (PARTITION BY variant ORDER BY target_date)
)
SELECT *, strategy_value / greatest(1, max(strategy_value) OVER (PARTITION BY variant ORDER BY target_date)) - 1
       AS drawdown
FROM valued
