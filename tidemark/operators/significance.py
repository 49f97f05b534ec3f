"""Paired significance tests of the accuracy gain over symbols.

The input is one difference ``d`` per paired symbol (sentiment minus baseline, rounded to 12
decimals). Spark reduces the pairs with ordinary aggregates; distribution functions are then
evaluated on the result (see ``tidemark.functions.distributions``). Each test takes ``by``, the
columns that tell experiments apart, and then returns one row per experiment, all in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidemark.functions import distributions as dist
from tidemark.functions.ranking import running_total

EXACT_WILCOXON_MAX = 50
NO_SPREAD = 1e-12  # differences are rounded to 12 decimals, so a smaller deviation is float noise


def _grouped(d: DataFrame, by: Sequence[str]) -> DataFrame | GroupedData:
    return d.groupBy(*by) if by else d


def _moments(d: DataFrame, by: Sequence[str]) -> DataFrame:
    sd = F.stddev_samp("d")
    return _grouped(d, by).agg(F.count("d").alias("n"), F.avg("d").alias("mean_diff"),
                               F.when(sd < NO_SPREAD, 0.0).otherwise(sd).alias("sd_diff"))


def paired_t_test(d: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """t = mean / (sd / sqrt(n)) with a two-sided p-value from Student's t (n - 1 df)."""
    m = _moments(d, by)
    ok = (F.col("n") >= 2) & (F.col("sd_diff") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("sd_diff") / F.sqrt(F.col("n"))))
    m = m.withColumn("t_stat", t)
    p = F.when(ok, dist.student_t_two_sided_p(F.col("t_stat"), F.col("n") - 1))
    m = m.withColumn("p_value", p)
    return m.select(*by, F.col("n").cast("long"), "mean_diff", "sd_diff", "t_stat", "p_value",
                    (F.col("p_value") < alpha).alias("significant"))


def cohens_d(d: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean difference over its sample deviation, with its verbal band."""
    m = _moments(d, by)
    v = F.when((F.col("n") >= 2) & (F.col("sd_diff") > 0), F.col("mean_diff") / F.col("sd_diff"))
    m = m.withColumn("d_value", v)
    a = F.abs(F.col("d_value"))
    effect = (F.when(a < 0.2, "Small effect").when(a < 0.5, "Small to medium effect")
              .when(a < 0.8, "Medium to large effect").when(a.isNotNull(), "Large effect"))
    return m.select(*by, F.col("n").cast("long"), "d_value", effect.alias("effect"))


def mean_diff_interval(d: DataFrame, level: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """mean -/+ t_{(1+level)/2, n-1} * sd / sqrt(n); both ends equal the mean when sd is 0."""
    m = _moments(d, by)
    crit = dist.student_t_quantile(F.lit((1.0 + level) / 2.0), F.col("n") - 1)
    half = F.when(F.col("n") < 2, F.lit(None).cast("double")).when(F.col("sd_diff") == 0, F.lit(0.0)).otherwise(
        crit * F.col("sd_diff") / F.sqrt(F.col("n")))
    m = m.withColumn("_half", half)
    return m.select(*by, F.col("n").cast("long"), F.lit(float(level)).alias("level"), "mean_diff",
                    F.when(F.col("n") >= 2, F.col("mean_diff") - F.col("_half")).alias("lower"),
                    F.when(F.col("n") >= 2, F.col("mean_diff") + F.col("_half")).alias("upper"))


def sign_test(d: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """One-sided sign test P(X >= wins), X ~ Binomial(wins + losses, 1/2), when wins > losses."""
    c = _grouped(d, by).agg(
        F.count_if(F.col("d") > 0).alias("wins"), F.count_if(F.col("d") < 0).alias("losses"),
        F.count_if(F.col("d") == 0).alias("ties"))
    p = F.when(F.col("wins") > F.col("losses"),
               dist.binomial_upper_tail(F.col("wins"), F.col("wins") + F.col("losses")))
    c = c.withColumn("p_value", p)
    return c.select(*by, "wins", "losses", "ties", "p_value", (F.col("p_value") < alpha).alias("significant"))


def wilcoxon_signed_rank(d: DataFrame, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """Wilcoxon signed-rank test; exact p for up to 50 non-zero differences.

    Equal |d| share their average rank, so only the distinct ones are put in order: how many lie
    below each is a running sum over their counts, and a rank within an experiment is that sum less
    the experiment's first. No experiment is gathered in one task. The exact null distribution counts
    the 2^n sign assignments by their positive-rank sum with a subset-sum recurrence over the doubled
    ranks (tied average ranks are halves), evaluated as an array fold on one row. Above 50 differences
    the normal approximation with the tie-corrected variance is used, without continuity correction.
    """
    keys = [f"_by{i}" for i in range(len(by) or 1)]
    d = d.select(*(F.col(c).alias(k) for c, k in zip(by, keys)), *([] if by else [F.lit(0).alias(keys[0])]), "d")
    distinct = d.filter(F.col("d").isNotNull() & (F.col("d") != 0)).groupBy(*keys, F.abs("d").alias("a")).agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.col("d") > 0).alias("up"))
    ordered = running_total(distinct, [*map(F.col, keys), F.col("a")], F.col("t"))
    middle = F.col("before") + (F.col("t") + 1) / 2.0
    down = F.col("t") - F.col("up")
    sums = ordered.groupBy(*keys).agg(
        F.min("before").alias("_first"), F.sum("t").alias("n_nonzero"), F.sum(F.col("up") * middle).alias("w_plus"),
        F.sum(down * middle).alias("w_minus"), F.sum("up").alias("_up"), F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias(
            "_tie_sum3")).withColumns({"w_plus": F.col("w_plus") - F.col("_first") * F.col("_up"), "w_minus": F.col("w_minus") - F.col(
                "_first") * (F.col("n_nonzero") - F.col("_up"))})
    # more ranks than the exact test uses are never gathered
    few = sums.filter(F.col("n_nonzero") <= EXACT_WILCOXON_MAX).select(*keys, "_first")
    rank2 = F.round(2 * (middle - F.col("_first"))).cast("int")
    ranks = ordered.join(few, keys).groupBy(*keys).agg(F.flatten(F.collect_list(F.array_repeat(rank2, F.col("t").cast(
        "int")))).alias("_r2"))
    groups = d.select(*keys).distinct() if by else d.sparkSession.range(1).select(F.lit(0).alias(keys[0]))
    same = lambda other: [F.col(f"g.{k}").eqNullSafe(F.col(f"{other}.{k}")) for k in keys]
    agg = groups.alias("g").join(sums.alias("s"), same("s"), "left").join(ranks.alias("r"), same("r"), "left").select(
        *(F.col(f"g.{k}").alias(k) for k in keys), F.coalesce("n_nonzero", F.lit(0)).alias("n_nonzero"), "w_plus", "w_minus",
        "_tie_sum3", F.coalesce("_r2", F.array().cast("array<int>")).alias("_r2"))
    n = F.col("n_nonzero")
    agg = agg.withColumn("w_stat", F.least("w_plus", "w_minus"))
    exact_ok = n <= EXACT_WILCOXON_MAX
    total2 = F.when(exact_ok, n * (n + 1)).otherwise(0).cast("int")
    # counts[s] = sign assignments whose doubled positive ranks sum to s
    start = F.transform(F.sequence(F.lit(0), total2), lambda s: F.when(s == 0, F.lit(1.0)).otherwise(F.lit(0.0)))

    def add_rank(counts, k):
        return F.transform(counts, lambda c, s: c + F.when(s >= k, counts[s - k]).otherwise(F.lit(0.0)))

    counts = F.aggregate(F.when(exact_ok, F.col("_r2")).otherwise(F.array().cast("array<int>")), start, add_rank)
    w2 = F.round(2 * F.col("w_stat")).cast("int")
    below = F.aggregate(F.slice(counts, 1, w2 + 1), F.lit(0.0), lambda acc, c: acc + c)
    exact_p = F.least(F.lit(1.0), 2.0 * below / F.pow(F.lit(2.0), n))
    mean = n * (n + 1) / 4.0
    var = n * (n + 1) * (2 * n + 1) / 24.0 - F.col("_tie_sum3") / 48.0
    z = (F.col("w_stat") - mean) / F.sqrt(var)
    approx_p = F.when(var > 0, dist.normal_two_sided_p(z)).otherwise(F.lit(1.0))
    p = F.when(n == 0, F.lit(None).cast("double")).when(exact_ok, exact_p).otherwise(approx_p)
    agg = agg.withColumn("p_value", p)
    some = n > 0
    return agg.select(
        *(F.col(k).alias(c) for c, k in zip(by, keys)),
        F.col("n_nonzero").cast("long"),
        F.when(some, F.col("w_plus")).alias("w_plus"),
        F.when(some, F.col("w_minus")).alias("w_minus"),
        F.when(some, F.col("w_stat")).alias("w_stat"),
        "p_value",
        (F.col("p_value") < alpha).alias("significant"),
    )


def _pearson(x: str, y: str):
    cov = F.covar_samp(x, y)
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when((F.count(x) >= 2) & (den > 0), cov / den)


def uplift_correlation(d: DataFrame) -> DataFrame:
    """Pearson correlation of baseline accuracy and recall with the gain, banded at +/-0.3."""
    g = d.agg(F.count(F.lit(1)).alias("n"), _pearson("base_acc", "d").alias("r_accuracy"),
              _pearson("base_recall", "d").alias("r_recall"))
    r = F.col("r_accuracy")
    band = (F.when(r < -0.3, "helps weaker baselines").when(r > 0.3, "helps stronger baselines")
            .when(r.isNotNull(), "no strong relation"))
    return g.select(F.col("n").cast("long"), "r_accuracy", "r_recall", band.alias("band"))


def uplift_trend_line(d: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of the gain on baseline accuracy, evaluated on an even grid."""
    g = d.agg(F.count(F.lit(1)).alias("n"), F.min("base_acc").alias("lo"), F.max("base_acc").alias("hi"),
              F.regr_slope("d", "base_acc").alias("slope"), F.regr_intercept("d", "base_acc").alias("intercept"))
    g = g.filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    pts = g.select("lo", "hi", "slope", "intercept", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    return pts.select(F.col("point").cast("int"), x.alias("x"),
                      (F.col("intercept") + F.col("slope") * x).alias("y"), "slope", "intercept")


def gain_tests(d: DataFrame, by: Sequence[str]) -> DataFrame:
    """All tests of the gain side by side, one row per experiment."""
    t = paired_t_test(d, by=by).select(*by, "n", "mean_diff", "t_stat", F.col("p_value").alias("t_p_value"))
    w = wilcoxon_signed_rank(d, by=by).select(*by, "w_stat", F.col("p_value").alias("w_p_value"))
    size = cohens_d(d, by=by).select(*by, "d_value", "effect")
    signs = sign_test(d, by=by).select(*by, "wins", "losses", "ties", F.col("p_value").alias("sign_p_value"))
    return t.join(w, list(by)).join(size, list(by)).join(signs, list(by))
