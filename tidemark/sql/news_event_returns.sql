-- Mean market-adjusted return per direction of strong news and bar offset from the event.
WITH bars AS (
  SELECT symbol, trade_date, log_return - avg(log_return) OVER (PARTITION BY trade_date) AS abnormal,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS j
  FROM return_features
), events AS (
  SELECT symbol, day, CASE WHEN avg_polarity > 0 THEN 'positive' ELSE 'negative' END AS direction
  FROM daily_sentiment WHERE abs(round(avg_polarity, 12)) >= 0.5
), placed AS (
  SELECT e.direction, b.symbol, b.j FROM events e ASOF JOIN bars b ON e.symbol = b.symbol AND e.day <= b.trade_date
), around AS (
  SELECT p.direction, CAST(b.j - p.j AS INTEGER) AS "offset", b.abnormal
  FROM placed p JOIN bars b ON p.symbol = b.symbol AND b.j BETWEEN p.j - 5 AND p.j + 5
), grid AS (
  SELECT direction, CAST(k AS INTEGER) AS "offset"
  FROM (VALUES ('positive'), ('negative')) d(direction), range(-5, 6) r(k)
), means AS (
  SELECT g.direction, g."offset", count(a.abnormal) AS events, avg(a.abnormal) AS mean_abnormal
  FROM grid g LEFT JOIN around a ON g.direction = a.direction AND g."offset" = a."offset"
  GROUP BY ALL
)
SELECT direction, "offset", events, mean_abnormal,
       sum(coalesce(mean_abnormal, 0)) OVER (PARTITION BY direction ORDER BY "offset") AS cumulative
FROM means
