-- Paired t-test of the rounded accuracy gain; the two-sided p-value uses the finite series for
-- Student's t with integer degrees of freedom (odd and even cases).
WITH d AS (SELECT round(new - base, 12) AS d FROM paired_metrics WHERE metric = 'accuracy'),
m AS (SELECT count(d) AS n, avg(d) AS mean_diff, stddev_samp(d) AS sd_diff FROM d),
t AS (SELECT *, CASE WHEN n >= 2 AND sd_diff > 0 THEN mean_diff / (sd_diff / sqrt(n)) END AS t_stat,
             n - 1 AS k FROM m),
a AS (
  SELECT *, atan(abs(t_stat) / sqrt(k)) AS th FROM t),
cdf AS (
  SELECT *,
         CASE WHEN t_stat IS NULL THEN NULL
              WHEN k % 2 = 1 AND k = 1 THEN 2 * th / pi()
              WHEN k % 2 = 1 THEN 2 / pi() * (th + sin(th) * cos(th) *
                   (SELECT sum(exp(j * ln(4) + 2 * lgamma(j + 1) - lgamma(2 * j + 2)) * pow(cos(th), 2 * j))
                    FROM range(0, CAST((k - 3) / 2 AS BIGINT) + 1) r(j)))
              ELSE sin(th) *
                   (SELECT sum(exp(lgamma(2 * j + 1) - j * ln(4) - 2 * lgamma(j + 1)) * pow(cos(th), 2 * j))
                    FROM range(0, CAST((k - 2) / 2 AS BIGINT) + 1) r(j)) END AS inside
  FROM a)
SELECT n, mean_diff, sd_diff, t_stat, 1 - inside AS p_value, (1 - inside) < 0.05 AS significant FROM cdf
