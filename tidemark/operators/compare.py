"""Comparison of two model variants over the per-symbol results table.

Results hold one row per (variant, symbol); pairing is a keyed join on symbol (never by row
position), differences are sentiment minus baseline, and values are rounded to 12 decimals
wherever they are ranked or tested for ties, so float noise cannot split equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import round12
from tidemark.functions.quantiles import exact_quantiles
from tidemark.functions.ranking import global_row_number

METRICS = ["accuracy", "precision", "recall", "f1_score", "loss"]
SHORT = {"accuracy": "acc", "precision": "precision", "recall": "recall", "f1_score": "f1", "loss": "loss"}
BASE, NEW = "baseline", "sentiment"


def metric_summary(results: DataFrame) -> DataFrame:
    """Per variant: mean metrics over symbols, accuracy spread and sample totals."""
    return results.groupBy("variant").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.avg("precision").alias("mean_precision"),
        F.avg("recall").alias("mean_recall"),
        F.avg("f1_score").alias("mean_f1"),
        F.avg("loss").alias("mean_loss"),
        F.stddev_samp("accuracy").alias("std_accuracy"),
        F.sum("train_samples").cast("long").alias("total_train_samples"),
        F.sum("test_samples").cast("long").alias("total_test_samples"),
        F.avg("best_epoch").alias("mean_best_epoch"),
    )


def long_metrics(results: DataFrame) -> DataFrame:
    """``(variant, symbol, metric, value)`` for the five metrics."""
    return results.select("variant", "symbol", *[F.col(m).cast("double") for m in METRICS]).unpivot(
        ["variant", "symbol"], METRICS, "metric", "value")


def metric_extremes(results: DataFrame) -> DataFrame:
    """Best (highest) and worst (lowest) symbol per variant and metric; ties to the smaller symbol."""
    long = long_metrics(results).filter(F.col("value").isNotNull())
    r = round12("value")
    best = F.min_by(F.struct("symbol", "value"), F.struct(-r, F.col("symbol")))
    worst = F.min_by(F.struct("symbol", "value"), F.struct(r, F.col("symbol")))
    df = long.groupBy("variant", "metric").agg(best.alias("b"), worst.alias("w"))
    return df.select("variant", "metric", F.col("b.symbol").alias("best_symbol"), F.col("b.value").alias("best_value"),
                     F.col("w.symbol").alias("worst_symbol"), F.col("w.value").alias("worst_value"))


def sentiment_uplift(results: DataFrame) -> DataFrame:
    """Per sentiment result: the same symbol's baseline accuracy and the improvement."""
    s = results.filter(F.col("variant") == NEW).select("symbol", F.col("accuracy").alias("sentiment_accuracy"))
    b = results.filter(F.col("variant") == BASE).select("symbol", F.col("accuracy").alias("baseline_accuracy"))
    df = s.join(b, "symbol", "left")
    imp = F.col("sentiment_accuracy") - F.col("baseline_accuracy")
    pct = (F.when(F.col("baseline_accuracy") > 0, 100.0 * imp / F.col("baseline_accuracy"))
           .when(F.col("baseline_accuracy") == 0, F.lit(0.0)))
    return df.select("symbol", "baseline_accuracy", "sentiment_accuracy", imp.alias("improvement"),
                     pct.alias("improvement_pct"))


def paired(results: DataFrame) -> DataFrame:
    """Symbols with both variants, baseline and sentiment columns side by side."""
    cols = METRICS + ["train_samples", "test_samples", "best_epoch"]
    b = results.filter(F.col("variant") == BASE).select("symbol", *[F.col(c).alias(f"b_{c}") for c in cols])
    s = results.filter(F.col("variant") == NEW).select("symbol", *[F.col(c).alias(f"s_{c}") for c in cols])
    return b.join(s, "symbol")


def paired_long(results: DataFrame) -> DataFrame:
    """``(symbol, metric, base, new)`` over paired symbols."""
    p = paired(results)
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").cast("double").alias("base"),
                             F.col(f"s_{m}").cast("double").alias("new")) for m in METRICS])
    return p.select("symbol", F.inline(arr))


def uplift_summary(results: DataFrame) -> DataFrame:
    """Per metric over paired symbols: both means, mean difference and both relative changes."""
    df = paired_long(results)
    g = df.groupBy("metric").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("base").alias("baseline_mean"),
        F.avg("new").alias("sentiment_mean"),
        F.avg(F.col("new") - F.col("base")).alias("mean_diff"),
        F.avg(F.when(F.col("base") > 0, 100.0 * (F.col("new") - F.col("base")) / F.col("base"))).alias("mean_of_ratios_pct"),
    )
    ratio = F.when(F.col("baseline_mean") != 0,
                   100.0 * (F.col("sentiment_mean") - F.col("baseline_mean")) / F.col("baseline_mean"))
    return g.select("metric", "pairs", "baseline_mean", "sentiment_mean", "mean_diff",
                    ratio.alias("ratio_of_means_pct"), "mean_of_ratios_pct")


def win_loss_tie(results: DataFrame) -> DataFrame:
    """Per metric: paired symbols where sentiment is higher, lower or equal (12-decimal rounding)."""
    d = round12(F.col("new") - F.col("base"))
    g = paired_long(results).groupBy("metric").agg(
        F.count_if(d > 0).alias("higher"), F.count_if(d < 0).alias("lower"), F.count_if(d == 0).alias("equal"))
    pairs = F.col("higher") + F.col("lower") + F.col("equal")
    return g.select("metric", pairs.alias("pairs"), "higher", "lower", "equal",
                    (F.col("higher") / pairs).alias("higher_share"), (F.col("lower") / pairs).alias("lower_share"),
                    (F.col("equal") / pairs).alias("equal_share"))


def comparison_report(results: DataFrame, listings: DataFrame) -> DataFrame:
    """Both variants side by side per symbol, with sector, sizes, metrics, epochs and differences."""
    p = paired(results)
    sectors = listings.select("symbol", "sector")
    df = p.join(sectors, "symbol", "left")
    cols = [F.col("symbol"), F.col("sector"), F.col("b_train_samples").alias("train_samples"),
            F.col("b_test_samples").alias("test_samples")]
    for prefix, src in (("baseline", "b"), ("sentiment", "s")):
        for m in METRICS:
            cols.append(F.col(f"{src}_{m}").alias(f"{prefix}_{SHORT[m]}"))
        cols.append(F.col(f"{src}_best_epoch").alias(f"{prefix}_epochs"))
    for m in METRICS:
        cols.append((F.col(f"s_{m}") - F.col(f"b_{m}")).alias(f"{SHORT[m]}_diff"))
    return df.select(*cols)


def accuracy_differences(results: DataFrame) -> DataFrame:
    """``(symbol, base_acc, base_recall, d)``: d = sentiment minus baseline accuracy, 12 decimals."""
    p = paired(results)
    return p.select("symbol", F.col("b_accuracy").alias("base_acc"), F.col("b_recall").alias("base_recall"),
                    round12(F.col("s_accuracy") - F.col("b_accuracy")).alias("d"))


def monthly_gains(predictions: DataFrame) -> DataFrame:
    """``(month, symbol, d)``: accuracy gain of each symbol in each month that has forecasts of both variants."""
    hit = (F.col("pred") == F.col("target")).cast("double")
    accuracy = lambda variant: F.avg(F.when(F.col("variant") == variant, hit))
    return predictions.groupBy("month", "symbol").agg(round12(accuracy(NEW) - accuracy(BASE)).alias("d")).filter("d is not null")


def sector_summary(comparison: DataFrame) -> DataFrame:
    """Per sector: gain mean and spread, symbol count and both mean accuracies, as reported."""
    g = comparison.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count(F.lit(1)).alias("stock_count"),
        F.bround(F.avg("acc_diff"), 4).alias("avg_improvement"),
        F.bround(F.stddev_samp("acc_diff"), 4).alias("std_improvement"),
        F.bround(F.avg("baseline_acc"), 4).alias("avg_baseline"),
        F.bround(F.avg("sentiment_acc"), 4).alias("avg_sentiment"),
    )
    pct = F.when(F.col("avg_baseline") != 0,
                 F.bround(100.0 * F.col("avg_improvement") / F.col("avg_baseline"), 2))
    return g.withColumn("improvement_pct", pct)


def convergence_summary(comparison: DataFrame) -> DataFrame:
    """Best epoch and loss per variant over paired symbols, and the mean loss improvement."""
    imp = F.avg(F.col("baseline_loss") - F.col("sentiment_loss"))
    rows = []
    for v in (BASE, NEW):
        rows.append(comparison.agg(
            F.lit(v).alias("variant"),
            F.count(F.lit(1)).alias("pairs"),
            F.avg(f"{v}_epochs").alias("mean_best_epoch"),
            F.stddev_samp(f"{v}_epochs").alias("sd_best_epoch"),
            F.avg(f"{v}_loss").alias("mean_loss"),
            F.stddev_samp(f"{v}_loss").alias("sd_loss"),
            imp.alias("mean_loss_improvement"),
        ))
    return rows[0].unionByName(rows[1])


def rank_shift(results: DataFrame) -> DataFrame:
    """Accuracy rank of each paired symbol under both variants and the move between them."""
    p = paired(results).select("symbol", "b_accuracy", "s_accuracy")
    p = global_row_number(p, [F.desc(round12("b_accuracy")), F.col("symbol")], "baseline_rank")
    p = global_row_number(p, [F.desc(round12("s_accuracy")), F.col("symbol")], "sentiment_rank")
    p = p.withColumns({c: F.col(c).cast("int") for c in ("baseline_rank", "sentiment_rank")})
    shift = F.col("baseline_rank") - F.col("sentiment_rank")
    return p.select("symbol", "baseline_rank", "sentiment_rank", shift.alias("shift"),
                    F.when(shift > 0, "up").when(shift < 0, "down").otherwise("same").alias("direction"))


def top_uplift_symbols(comparison: DataFrame, k: int = 5) -> DataFrame:
    """The k largest and the k smallest accuracy gains (rounded to 12 decimals, ties by symbol).

    Each list is a distributed top-k (``orderBy().limit(k)``); positions are numbered over the
    k rows only.
    """
    cols = ["symbol", "sector", "baseline_acc", "sentiment_acc", "acc_diff", "sentiment_f1"]
    d = comparison.filter(F.col("acc_diff").isNotNull()).select(*cols, round12("acc_diff").alias("_r"))
    out = None
    for label, order in (("best", [F.desc("_r"), F.col("symbol")]), ("worst", [F.col("_r"), F.col("symbol")])):
        top = d.orderBy(*order).limit(k)
        top = top.select(F.lit(label).alias("list"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                         *cols)
        out = top if out is None else out.unionByName(top)
    return out


def metric_box_stats(results: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers, outlier count and mean per variant and metric.

    ``results`` is read several times. What is broadcast has one row per variant and metric.
    """
    long = long_metrics(results).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    q = exact_quantiles(long, ["variant", "metric"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = long.join(F.broadcast(q), ["variant", "metric"])
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    g = j.groupBy("variant", "metric", "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
        F.avg("value").alias("mean"),
    )
    j2 = long.join(F.broadcast(g.select("variant", "metric", "whisker_low", "whisker_high")), ["variant", "metric"])
    out = j2.groupBy("variant", "metric").agg(
        F.count_if((F.col("value") < F.col("whisker_low")) | (F.col("value") > F.col("whisker_high"))).alias("outliers"))
    return g.join(out, ["variant", "metric"]).select(
        "variant", "metric", F.col("n").cast("long"), "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"), "mean")


def metric_density(results: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density per variant and metric on an even grid (Scott's bandwidth).

    The broadcast grid has ``points`` rows per variant and metric.
    """
    long = long_metrics(results).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    st = long.groupBy("variant", "metric").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    st = st.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = st.select("variant", "metric", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                     "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    j = long.join(F.broadcast(grid), ["variant", "metric"])
    z = (F.col("x") - F.col("value")) / F.col("h")
    kern = F.exp(-z * z / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return j.groupBy("variant", "metric", "point", "x").agg((F.sum(kern) / F.first("n")).alias("density")).select(
        "variant", "metric", F.col("point").cast("int"), "x", "density")


def diff_histogram(comparison: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the pooled accuracy, precision, recall and F1 differences."""
    vals = comparison.select(F.explode(F.array("acc_diff", "precision_diff", "recall_diff", "f1_diff")).alias("v")) \
        .filter(F.col("v").isNotNull())
    st = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("pooled_mean"))
    st = st.filter(F.col("lo").isNotNull()).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    one = F.lit(1).alias("_one")
    j = vals.select("v", one).join(F.broadcast(st.select("*", one)), "_one")
    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("width")) + 1, F.lit(1)), F.lit(bins))
    j = j.withColumn("_b", F.when(F.col("width") == 0, F.lit(1)).otherwise(guess).cast("int"))
    # settle values that rounding put one bin off, by comparing with the bin edges themselves
    low_edge = F.col("lo") + (F.col("_b") - 1) * F.col("width")
    high_edge = F.col("lo") + F.col("_b") * F.col("width")
    b = (F.when(F.col("width") == 0, F.col("_b"))
         .when((F.col("v") < low_edge) & (F.col("_b") > 1), F.col("_b") - 1)
         .when((F.col("v") >= high_edge) & (F.col("_b") < bins), F.col("_b") + 1)
         .otherwise(F.col("_b")))
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = st.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "width", "pooled_mean")
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "pooled_mean",
    )


def metric_matrix(comparison: DataFrame) -> DataFrame:
    """Long-form metric-by-symbol matrix of sentiment-minus-baseline differences."""
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{SHORT[m]}_diff").alias("diff")) for m in METRICS])
    return comparison.select("symbol", F.inline(arr)).select("metric", "symbol", "diff")


def distinct_sectors(comparison: DataFrame) -> DataFrame:
    return comparison.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.count(F.lit(1)).alias("symbols"))


def uplift_by_outcome(uplift: DataFrame, returns: DataFrame, articles: DataFrame) -> DataFrame:
    """Mean accuracy, volatility and news coverage of symbols that gained, lost or did not change.

    ``returns`` has one row per clean bar with its ``log_return``, ``articles`` one row per clean
    article. Each symbol counts once; one without a value is left out of that mean only.
    """
    bars = returns.groupBy("symbol").agg(F.count(F.lit(1)).alias("_bars"), F.stddev_samp("log_return").alias("_volatility"))
    news = articles.groupBy("symbol").agg(F.count(F.lit(1)).alias("_articles"))
    change = round12("improvement")
    outcome = F.when(change > 0, "improved").when(change < 0, "degraded").otherwise("unchanged")
    rows = uplift.filter(F.col("improvement").isNotNull()).join(bars, "symbol", "left").join(news, "symbol", "left")
    return rows.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("symbols"), F.avg("improvement").alias("mean_improvement"),
        F.avg("baseline_accuracy").alias("mean_baseline_accuracy"), F.avg("_volatility").alias("mean_volatility"),
        F.avg(F.coalesce("_articles", F.lit(0)) / F.col("_bars")).alias("mean_articles_per_bar"))
