-- Wilcoxon signed-rank test of the rounded accuracy gain: average ranks of |d| for ties, exact
-- two-sided p by counting sign assignments over doubled ranks (up to 50 pairs), else the
-- tie-corrected normal approximation.
WITH RECURSIVE d AS (
  SELECT round(new - base, 12) AS d FROM paired_metrics WHERE metric = 'accuracy'),
nz AS (SELECT d, abs(d) AS a FROM d WHERE d IS NOT NULL AND d <> 0),
r AS (
  SELECT d, a, rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS rnk,
         count(*) OVER (PARTITION BY a) AS t,
         row_number() OVER (ORDER BY a, d) AS i
  FROM nz),
s AS (
  SELECT count(*) AS n,
         coalesce(sum(CASE WHEN d > 0 THEN rnk ELSE 0 END), 0) AS w_plus,
         coalesce(sum(CASE WHEN d < 0 THEN rnk ELSE 0 END), 0) AS w_minus,
         coalesce(sum(t * t - 1), 0) / 1.0 AS tie_sum3 -- t rows of a tie add up to t^3 - t
  FROM r),
dp(i, counts) AS (
  SELECT 0, list_transform(range(0, CAST((SELECT n * (n + 1) FROM s) AS BIGINT) + 1), lambda x: CASE WHEN x = 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
  UNION ALL
  SELECT dp.i + 1,
         list_transform(dp.counts, lambda c, idx: c + CASE WHEN idx - 1 >= CAST(round(2 * r.rnk) AS BIGINT)
                                                      THEN dp.counts[idx - CAST(round(2 * r.rnk) AS BIGINT)] ELSE CAST(0 AS DOUBLE) END)
  FROM dp JOIN r ON r.i = dp.i + 1
  WHERE dp.i < (SELECT n FROM s) AND (SELECT n FROM s) <= 50),
final AS (SELECT counts FROM dp WHERE i = (SELECT n FROM s)),
w AS (SELECT *, least(w_plus, w_minus) AS w_stat FROM s),
z AS (SELECT *, abs(w_stat - n * (n + 1) / 4.0) / sqrt(greatest(n * (n + 1) * (2 * n + 1) / 24.0 - tie_sum3 / 48.0, 1e-300)) AS za FROM w),
-- P(0 <= Z <= za) by Simpson's rule on 4000 intervals
phi AS (SELECT z.*, (SELECT sum(CASE WHEN k = 0 OR k = 4000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END
                                   * exp(-(k * za / 4000) * (k * za / 4000) / 2)) * (za / 4000) / 3 / sqrt(2 * pi())
                            FROM range(0, 4001) t(k)) AS half FROM z)
SELECT *, p_value < 0.05 AS significant FROM (
SELECT n AS n_nonzero,
       CASE WHEN n > 0 THEN w_plus END AS w_plus,
       CASE WHEN n > 0 THEN w_minus END AS w_minus,
       CASE WHEN n > 0 THEN w_stat END AS w_stat,
       CASE WHEN n = 0 THEN NULL
            WHEN n <= 50 THEN least(1.0, 2.0 * list_sum(list_slice((SELECT counts FROM final), 1, CAST(round(2 * w_stat) AS BIGINT) + 1)) / pow(2, n))
            ELSE CASE WHEN n * (n + 1) * (2 * n + 1) / 24.0 - tie_sum3 / 48.0 > 0
                      THEN 1 - 2 * half ELSE 1.0 END END AS p_value
FROM phi
)
