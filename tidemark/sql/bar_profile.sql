-- Delivered bars per symbol: rows, distinct days, date range, missing closes, last load.
SELECT symbol,
       count(*) AS raw_rows,
       count(DISTINCT trade_date) AS days,
       min(trade_date) AS first_date,
       max(trade_date) AS last_date,
       count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS missing_close,
       max(loaded_at) AS last_loaded_at
FROM daily_bars
GROUP BY symbol
