"""The nested summary document of an experiment and its plain-language findings.

Every section is a one-row aggregate; the sections are combined on a constant key into one row
of nested structs, and ``to_json`` renders the document. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import compare as cmp
from tidemark.operators import significance as sig


def _one(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(1).alias("_k"), F.struct(*df.columns).alias(name))


def _many(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    s = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in df.columns if c not in order])
    return df.agg(F.array_sort(F.collect_list(s)).alias(name)).select(F.lit(1).alias("_k"), name)


def summary_report(results: DataFrame, comparison: DataFrame, generated_at) -> DataFrame:
    """One row: dataset sizes, per-variant summaries, comparison, tests and sectors, plus JSON."""
    d = cmp.accuracy_differences(results)
    dataset = results.agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("results"),
        F.sum("train_samples").cast("long").alias("train_samples"),
        F.sum("test_samples").cast("long").alias("test_samples"),
    )
    parts = [
        _one(dataset, "dataset"),
        _many(cmp.metric_summary(results), "variants", ["variant"]),
        _many(cmp.metric_extremes(results), "extremes", ["variant", "metric"]),
        _many(cmp.uplift_summary(results), "uplift", ["metric"]),
        _many(cmp.win_loss_tie(results), "win_loss_tie", ["metric"]),
        _one(sig.paired_t_test(d), "t_test"),
        _one(sig.wilcoxon_signed_rank(d), "wilcoxon"),
        _one(sig.cohens_d(d), "effect_size"),
        _one(sig.mean_diff_interval(d), "interval"),
        _one(sig.sign_test(d), "sign_test"),
        _one(sig.uplift_correlation(d), "correlation"),
        _many(cmp.sector_summary(comparison), "sectors", ["sector"]),
        _many(cmp.top_uplift_symbols(comparison, 1), "leaders", ["list", "position"]),
    ]
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.join(p, "_k", "left")
    doc = doc.drop("_k").withColumn("generated_at", F.lit(generated_at).cast("timestamp"))
    cols = doc.columns
    return doc.select("generated_at", *[c for c in cols if c != "generated_at"],
                      F.to_json(F.struct(*cols)).alias("report_json"))


def insights(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Numbered findings and the three-way conclusion drawn from the summary report."""
    acc = F.filter("uplift", lambda u: u["metric"] == "accuracy")[0]
    wlt = F.filter("win_loss_tie", lambda u: u["metric"] == "accuracy")[0]
    t = F.col("t_test")
    gain = acc["mean_diff"]
    # sectors arrive in order of name, so the first of equal gains wins
    best_gain = F.array_max(F.transform("sectors", lambda s: s["avg_improvement"]))
    sector = F.get(F.filter("sectors", lambda s: s["avg_improvement"] == best_gain), F.lit(0))
    best = F.get(F.filter("leaders", lambda s: (s["list"] == "best") & (s["acc_diff"] > 0)), F.lit(0))
    worst = F.get(F.filter("leaders", lambda s: (s["list"] == "worst") & (s["acc_diff"] < 0)), F.lit(0))
    significant = (t["p_value"] < alpha) & (gain > 0)
    conclusion = (F.when(significant, F.lit("significant gain"))
                  .when(gain > 0, F.lit("unproven gain")).otherwise(F.lit("no gain")))
    findings = F.array(
        F.format_string("%d symbols compared over %d results.", F.col("dataset.symbols"), F.col("dataset.results")),
        F.format_string("Mean accuracy baseline %.4f, sentiment %.4f (difference %+.4f).",
                        acc["baseline_mean"], acc["sentiment_mean"], gain),
        F.format_string("Sentiment was higher on %d, lower on %d and equal on %d paired symbols.",
                        wlt["higher"], wlt["lower"], wlt["equal"]),
        F.when(t["p_value"].isNotNull(), F.format_string(
            "Paired t-test: t = %.4f, p = %.6f (%s at %.2f).", t["t_stat"], t["p_value"],
            F.when(t["p_value"] < alpha, "significant").otherwise("not significant"), F.lit(alpha))),
        F.when(F.col("wilcoxon.p_value").isNotNull(), F.format_string(
            "Wilcoxon signed-rank: W = %.1f, p = %.6f.", F.col("wilcoxon.w_stat"), F.col("wilcoxon.p_value"))),
        F.when(F.col("effect_size.effect").isNotNull(), F.format_string(
            "Effect size d = %.4f (%s).", F.col("effect_size.d_value"), F.col("effect_size.effect"))),
        F.when(F.col("correlation.band").isNotNull(), F.format_string(
            "Gain versus baseline accuracy: r = %.4f, %s.", F.col("correlation.r_accuracy"), F.col("correlation.band"))),
        F.when(sector.isNotNull(), F.format_string(
            "Best sector: %s with a mean gain of %+.4f over %d symbols.", sector["sector"], sector["avg_improvement"],
            sector["stock_count"])),
        F.when(best.isNotNull(), F.format_string("Largest gain: %s with %+.4f.", best["symbol"], best["acc_diff"])),
        F.when(worst.isNotNull(), F.format_string("Largest loss: %s with %+.4f.", worst["symbol"], worst["acc_diff"])),
        F.format_string("Conclusion: %s.", conclusion),
    )
    rows = summary.select(F.posexplode(F.array_compact(findings)).alias("pos", "text"),
                          F.size(F.array_compact(findings)).alias("_n"), conclusion.alias("conclusion"))
    return rows.select((F.col("pos") + 1).cast("int").alias("position"),
                       F.when(F.col("pos") == F.col("_n") - 1, "conclusion").otherwise("finding").alias("kind"),
                       "text", "conclusion")
