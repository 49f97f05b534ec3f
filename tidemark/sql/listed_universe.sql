-- Clean bars of every listed symbol from 2018-01-01 (inclusive) to 2024-01-01 (exclusive).
SELECT symbol, trade_date, open, high, low, close, volume
FROM clean_bars
WHERE symbol IN (SELECT symbol FROM listings)
  AND trade_date >= DATE '2018-01-01' AND trade_date < DATE '2024-01-01'
