-- Per symbol with clean bars: merged rows, first and last merged date, 48 features and status.
WITH s AS (SELECT DISTINCT symbol FROM clean_bars),
m AS (SELECT symbol, count(*) AS total_rows, min(trade_date) AS date_from, max(trade_date) AS date_to
      FROM merged_rows GROUP BY symbol)
SELECT s.symbol, coalesce(total_rows, 0) AS total_rows, date_from, date_to, 48 AS total_features,
       CASE WHEN coalesce(total_rows, 0) > 0 THEN 'Success' ELSE 'Empty' END AS status
FROM s LEFT JOIN m USING (symbol)
