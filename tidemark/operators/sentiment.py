"""Daily news sentiment per symbol: calendar-day means and the six daily news features.

Scored articles are aggregated per (symbol, day) with map-side partial aggregation, so the
symbol that carries a tenth of the feed is reduced before any shuffle. The calendar runs
from each symbol's first to last scored day (dates are validated upstream, so it is bounded),
and the day windows run over it, one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import present
from tidemark.operators import articles as art

NEWS_FEATURES = ["avg_polarity", "avg_confidence", "news_article_count", "sentiment_change",
                 "momentum_3d", "momentum_5d"]


def fill_calendar(days: DataFrame) -> DataFrame:
    """``days`` of each symbol with the calendar days missing between them, whose other columns are NULL.

    Each day brings the empty ones up to the symbol's next day along, so nothing is joined.
    """
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), F.col("day"))
    values = [c for c in days.columns if c not in ("symbol", "day")]
    every = days.withColumn("_until", until).select("*", F.explode(F.sequence("day", "_until")).alias("_day"))
    return every.select("symbol", F.col("_day").alias("day"),
                        *[F.when(F.col("_day") == F.col("day"), F.col(c)).alias(c) for c in values])


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean polarity and confidence of scored articles per symbol and calendar day, zero-filled."""
    s = scored.filter(F.col("polarity").isNotNull())
    daily = s.groupBy("symbol", "day").agg(
        F.avg("polarity").alias("avg_polarity"),
        F.avg("confidence").alias("avg_confidence"),
        F.count(F.lit(1)).alias("scored_articles"),
    )
    return fill_calendar(daily).select(
        "symbol", "day",
        F.coalesce("avg_polarity", F.lit(0.0)).alias("avg_polarity"),
        F.coalesce("avg_confidence", F.lit(0.0)).alias("avg_confidence"),
        F.coalesce("scored_articles", F.lit(0)).cast("long").alias("scored_articles"),
    )


def _momentum(p, n: int, w) -> "F.Column":
    frame = w.rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count(p).over(frame) == n, F.avg(p).over(frame)).otherwise(F.lit(0.0))


def news_features(daily: DataFrame, clean_articles: DataFrame) -> DataFrame:
    """The six daily news features on each symbol's gap-free calendar.

    ``news_article_count`` counts every clean article of the day, blank and unscored ones too;
    articles outside the symbol's calendar are not counted.
    """
    counts = clean_articles.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("news_article_count"))
    df = daily.join(counts, ["symbol", "day"], "left")
    w = Window.partitionBy("symbol").orderBy("day")
    p = F.col("avg_polarity")
    return df.select(
        "symbol", "day", "avg_polarity", "avg_confidence",
        F.coalesce("news_article_count", F.lit(0)).cast("long").alias("news_article_count"),
        F.coalesce(p - F.lag(p).over(w), F.lit(0.0)).alias("sentiment_change"),
        _momentum(p, 3, w).alias("momentum_3d"),
        _momentum(p, 5, w).alias("momentum_5d"),
    )


def merge_price_news(prices: DataFrame, news: DataFrame) -> DataFrame:
    """Every price feature row with the news features of its exact trading date, else zeros."""
    n = news.select(F.col("symbol"), F.col("day").alias("trade_date"), *NEWS_FEATURES)
    joined = prices.join(n, ["symbol", "trade_date"], "left")
    fill = {c: F.coalesce(F.col(c), F.lit(0).cast("long" if c == "news_article_count" else "double"))
            for c in NEWS_FEATURES}
    return joined.withColumns(fill).select(*prices.columns, *NEWS_FEATURES)


def daily_news(clean_articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Daily sentiment and article counts per symbol in one aggregation, on the scored calendar.

    The same values as ``daily_sentiment`` plus ``news_article_count`` as in ``news_features``:
    every clean article (blank and unscored ones too) is counted by day, and only scored,
    non-blank ones enter the means. Articles and their latest scores are both aggregated by
    ``article_id``, so their join needs no further shuffle.
    """
    latest = art.latest_scores(scores).filter(F.col("label").isNotNull() & present("confidence")).select(
        "article_id", "label", "confidence")
    a = clean_articles.select("article_id", "symbol", "day", "is_blank").join(latest, "article_id", "left")
    pol = F.when(~F.col("is_blank"), art.polarity(F.col("label"), F.col("confidence")))
    a = a.select("symbol", "day", pol.alias("p"), F.when(pol.isNotNull(), F.col("confidence")).alias("c"))
    per_day = a.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("news_article_count"),
        F.count("p").alias("scored_articles"),
        F.avg("p").alias("avg_polarity"),
        F.avg("c").alias("avg_confidence"),
    )
    scored = F.when(F.col("scored_articles") > 0, F.col("day"))
    by_symbol = Window.partitionBy("symbol")
    covered = per_day.withColumns({"_lo": F.min(scored).over(by_symbol), "_hi": F.max(scored).over(by_symbol)}).filter(
        F.col("day").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")
    return fill_calendar(covered).select(
        "symbol", "day",
        F.coalesce("avg_polarity", F.lit(0.0)).alias("avg_polarity"),
        F.coalesce("avg_confidence", F.lit(0.0)).alias("avg_confidence"),
        F.coalesce("scored_articles", F.lit(0)).cast("long").alias("scored_articles"),
        F.coalesce("news_article_count", F.lit(0)).cast("long").alias("news_article_count"),
    )


def news_features_from_daily(daily: DataFrame) -> DataFrame:
    """The six news features from ``daily_news`` rows (change and momentum over calendar days)."""
    w = Window.partitionBy("symbol").orderBy("day")
    p = F.col("avg_polarity")
    return daily.select(
        "symbol", "day", "avg_polarity", "avg_confidence", "news_article_count",
        F.coalesce(p - F.lag(p).over(w), F.lit(0.0)).alias("sentiment_change"),
        _momentum(p, 3, w).alias("momentum_3d"),
        _momentum(p, 5, w).alias("momentum_5d"),
    )
