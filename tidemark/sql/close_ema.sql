-- Exponential average of the close with span 10 by its recurrence over each symbol's history.
SELECT symbol, trade_date,
       list_reduce(list(close) OVER (PARTITION BY symbol ORDER BY trade_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   lambda acc, x: (1 - 2.0 / 11) * acc + 2.0 / 11 * x) AS ema
FROM clean_bars
