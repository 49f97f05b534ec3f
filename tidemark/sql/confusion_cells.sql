-- Four zero-filled (actual, predicted) cells per run with shares within each actual class.
WITH runs AS (SELECT DISTINCT variant, symbol FROM usable_forecasts),
cells AS (SELECT * FROM runs, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)),
cnt AS (SELECT variant, symbol, target AS actual, pred AS predicted, count(*) AS n
        FROM usable_forecasts GROUP BY ALL),
tot AS (SELECT variant, symbol, target AS actual, count(*) AS n FROM usable_forecasts GROUP BY ALL)
SELECT cells.variant, cells.symbol, cells.actual, cells.predicted, coalesce(cnt.n, 0) AS count,
       CASE WHEN tot.n > 0 THEN 100.0 * coalesce(cnt.n, 0) / tot.n END AS pct_of_actual
FROM cells
LEFT JOIN cnt USING (variant, symbol, actual, predicted)
LEFT JOIN tot USING (variant, symbol, actual)
