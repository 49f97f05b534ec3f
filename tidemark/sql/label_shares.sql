-- Up and down label counts per symbol in the price feature table, with shares and their ratio.
SELECT symbol, count(target) AS labelled,
       count(*) FILTER (WHERE target = 1) AS up, count(*) FILTER (WHERE target = 0) AS down,
       CASE WHEN count(target) > 0 THEN 100.0 * count(*) FILTER (WHERE target = 1) / count(target) END AS up_pct,
       CASE WHEN count(target) > 0 THEN 100.0 * count(*) FILTER (WHERE target = 0) / count(target) END AS down_pct,
       CASE WHEN count(*) FILTER (WHERE target = 0) > 0
            THEN count(*) FILTER (WHERE target = 1) / count(*) FILTER (WHERE target = 0) END AS up_down_ratio
FROM feature_rows GROUP BY symbol
