"""Data checks and profiles: coverage, quarantine reconciliation, missing values, descriptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import present
from tidemark.functions.quantiles import exact_quantiles
from tidemark.operators import articles as art
from tidemark.operators import bars as bar


def table_profile(raw_bars: DataFrame) -> DataFrame:
    """Per symbol: delivered rows, distinct days, date range, missing closes, last load time."""
    return raw_bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("trade_date").alias("days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_if(~present("close")).alias("missing_close"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def select_universe(clean: DataFrame, symbols: list[str] | DataFrame,
                    start=dt.date(2018, 1, 1), end=dt.date(2024, 1, 1)) -> DataFrame:
    """Clean bars of the chosen symbols with ``start <= trade_date < end``.

    ``symbols`` is a list (pushed into the scan as an IN filter) or a DataFrame with a
    ``symbol`` column (a left-semi join, for universes too large to inline).
    """
    cols = ["symbol", "trade_date", "open", "high", "low", "close", "volume"]
    df = clean.filter((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end)))
    if isinstance(symbols, DataFrame):
        df = df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    else:
        df = df.filter(F.col("symbol").isin(sorted(set(symbols))))
    return df.select(*cols)


def symbol_coverage(clean_bars: DataFrame, clean_articles: DataFrame) -> DataFrame:
    """Symbols with bars, news or both; the ones lacking either are reported as skipped."""
    b = clean_bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_days"))
    a = clean_articles.groupBy("symbol").agg(F.count(F.lit(1)).alias("articles"))
    df = b.join(a, "symbol", "full_outer").fillna(0, ["bar_days", "articles"])
    status = (F.when((F.col("bar_days") > 0) & (F.col("articles") > 0), "processed")
              .when(F.col("bar_days") > 0, "skipped_no_news").otherwise("skipped_no_bars"))
    return df.select("symbol", F.col("bar_days").cast("long"), F.col("articles").cast("long"),
                     status.alias("status"))


def run_status(coverage: DataFrame, news_features: DataFrame) -> DataFrame:
    """Symbols and daily feature rows per outcome of the news-feature run."""
    days = news_features.groupBy("symbol").agg(F.count(F.lit(1)).alias("days"))
    df = coverage.join(days, "symbol", "left")
    status = (F.when(F.col("days") > 0, "success")
              .when(F.col("articles") > 0, "no_scored_news")
              .when(F.col("bar_days") > 0, "no_news"))
    df = df.withColumn("status", status).filter(F.col("status").isNotNull())
    return df.groupBy("status").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.coalesce(F.sum("days"), F.lit(0)).cast("long").alias("days"),
    )


def cleaning_audit(clean: DataFrame, features: DataFrame) -> DataFrame:
    """Per symbol: clean bars in, feature rows out and rows removed."""
    before = clean.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_before"))
    after = features.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_after"))
    df = before.join(after, "symbol", "left").fillna(0, ["rows_after"])
    return df.select("symbol", "rows_before", F.col("rows_after").cast("long"),
                     (F.col("rows_before") - F.col("rows_after")).alias("removed"))


def label_balance(features: DataFrame) -> DataFrame:
    """Up and down label counts per symbol, with shares and their ratio."""
    df = features.groupBy("symbol").agg(
        F.count("target").alias("labelled"),
        F.count_if(F.col("target") == 1).alias("up"),
        F.count_if(F.col("target") == 0).alias("down"),
    )
    return df.withColumns({
        "up_pct": F.try_divide(100.0 * F.col("up"), F.col("labelled")),
        "down_pct": F.try_divide(100.0 * F.col("down"), F.col("labelled")),
        "up_down_ratio": F.try_divide(F.col("up").cast("double"), F.col("down")),
    })


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in double columns) per column and in total, in one pass."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(f)).alias(f"m{i}") for i, f in enumerate(fields)])
    pairs = ", ".join(f"'{f.name}', m{i}" for i, f in enumerate(fields))
    long = agg.selectExpr("_rows", f"stack({len(fields)}, {pairs}) as (column_name, missing)")
    total = long.groupBy("_rows").agg(F.sum("missing").alias("missing")).select(
        F.lit("total").alias("column_name"), "missing", "_rows")
    return long.select("column_name", "missing", "_rows").unionByName(total).select(
        "column_name", F.col("missing").cast("long"), F.col("_rows").cast("long").alias("rows"))


def unpivot_numeric(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Long form ``(*keys, column_name, value)`` of the given numeric columns."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        keys, cols, "column_name", "value")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per column."""
    long = unpivot_numeric(df, [], cols).withColumn("value", F.when(present("value"), F.col("value")))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = moments.join(q.drop("n"), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_quantiles(df: DataFrame, key: str, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every column per key with a bounded sketch per group."""
    long = unpivot_numeric(df, [key], cols).filter(present("value"))
    return long.groupBy(key, "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
    ).select(key, "column_name", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
             F.col("q")[2].alias("p75"))


def quarantine_summary(raw_bars: DataFrame, raw_articles: DataFrame) -> DataFrame:
    """Keys accepted and quarantined per reason, for bars and articles."""
    b = bar.latest_deliveries(raw_bars).groupBy("reason").agg(F.count(F.lit(1)).alias("keys"))
    a = art.latest_articles(raw_articles).groupBy("reason").agg(F.count(F.lit(1)).alias("keys"))
    return (b.select(F.lit("daily_bars").alias("table_name"), "reason", "keys")
            .unionByName(a.select(F.lit("news_articles").alias("table_name"), "reason", "keys")))


def approx_daily_article_counts(raw_articles: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Per symbol and publication day: exact delivered rows and a sketched count of distinct articles.

    The sketch lists its values while they are few, so small groups stay small; beyond that its
    standard error is about ``1 / 2 ** (log_buckets / 2)``.
    """
    df = raw_articles.filter(F.col("published_at").isNotNull()).withColumn("day", F.to_date("published_at"))
    return df.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("article_id", log_buckets)).alias("articles_approx"),
    )


def merge_summary(clean: DataFrame, merged: DataFrame, feature_count: int = 48) -> DataFrame:
    """Per symbol with clean bars: merged rows, date range, feature count and status."""
    syms = clean.select("symbol").distinct()
    m = merged.groupBy("symbol").agg(F.count(F.lit(1)).alias("total_rows"),
                                     F.min("trade_date").alias("date_from"),
                                     F.max("trade_date").alias("date_to"))
    df = syms.join(m, "symbol", "left").fillna(0, ["total_rows"])
    return df.select(
        "symbol", F.col("total_rows").cast("long"), "date_from", "date_to",
        F.lit(feature_count).cast("int").alias("total_features"),
        F.when(F.col("total_rows") > 0, "Success").otherwise("Empty").alias("status"),
    )


def news_days(merged: DataFrame, outcome: int | None = None) -> DataFrame:
    """Merged trading days that carry news, for inspection of the join.

    ``outcome`` keeps the days followed by a rise (1) or by none (0).
    """
    days = merged.filter(F.col("news_article_count") > 0)
    if outcome is not None:
        days = days.filter(F.col("target") == outcome)
    return days.select(
        "symbol", "trade_date", "close", "news_article_count", "avg_polarity", "momentum_3d")


def sentiment_direction_link(merged: DataFrame) -> DataFrame:
    """Per symbol: how the day's news sentiment lines up with the next day's direction.

    Over merged trading days with news and a known label: days, the up share after positive
    and after negative average polarity, and the Pearson correlation of polarity with the
    label (NULL for fewer than 2 days or a constant series). A first look, before any model,
    at whether sentiment carries signal for the direction label.
    """
    df = merged.filter((F.col("news_article_count") > 0) & F.col("target").isNotNull())
    p, y = F.col("avg_polarity"), F.col("target").cast("double")
    den = F.stddev_samp(p) * F.stddev_samp(y)
    return df.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.when(p > 0, y)).alias("up_share_after_positive"),
        F.avg(F.when(p < 0, y)).alias("up_share_after_negative"),
        F.when((F.count(F.lit(1)) >= 2) & (den > 0), F.covar_samp(p, y) / den).alias("r_polarity_target"),
    )
