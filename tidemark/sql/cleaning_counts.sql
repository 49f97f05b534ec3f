-- Clean bars in, feature rows out and rows removed per symbol.
WITH b AS (SELECT symbol, count(*) AS rows_before FROM clean_bars GROUP BY symbol),
f AS (SELECT symbol, count(*) AS rows_after FROM feature_rows GROUP BY symbol)
SELECT b.symbol, rows_before, coalesce(rows_after, 0) AS rows_after, rows_before - coalesce(rows_after, 0) AS removed
FROM b LEFT JOIN f USING (symbol)
