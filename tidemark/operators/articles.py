"""Curation of the news feed and of classifier scores.

An article's latest delivery has the greatest ``ingested_at``; ties go to the smallest title,
then the smallest description (NULL first, binary order). A score's latest row has the greatest
``scored_at``; ties go to the greatest confidence (NULL lowest), then the smallest label and model.
Both resolutions are single ``min_by`` aggregates keyed by ``article_id`` after one shuffle by
that key (repeats are a few percent, so a map-side partial aggregate would only add a sort); the
key spreads a hot symbol over its many articles, and articles and scores come out partitioned
alike, so joining them needs no further shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import present

VALID_FROM = dt.datetime(2018, 1, 1)
VALID_TO = dt.datetime(2024, 1, 1)
RAW_COLUMNS = ["article_id", "symbol", "published_at", "title", "description", "source", "url", "ingested_at"]
CLEAN_COLUMNS = ["article_id", "symbol", "published_at", "day", "title", "description", "source", "url",
                 "ingested_at", "full_text", "is_blank", "deliveries"]
SCORE_COLUMNS = ["article_id", "model", "label", "confidence", "scored_at", "scores"]


def _nulls_first(c: str) -> Column:
    return F.struct(F.col(c).isNotNull().cast("int").alias("p"), F.col(c).alias("v"))


def article_order() -> Column:
    """Ascending sort key whose minimum is an article's latest delivery."""
    return F.struct(
        (-F.unix_micros(F.col("ingested_at"))).alias("t"),
        _nulls_first("title").alias("ti"),
        _nulls_first("description").alias("de"),
        _nulls_first("source").alias("so"),
        F.col("url").alias("u"),
    )


def full_text() -> Column:
    """Title, one space, description; NULL parts read as empty, nothing trimmed."""
    return F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("description"), F.lit("")))


def is_blank(text: Column) -> Column:
    """True when the text holds only Unicode white space (tabs, newlines, no-break spaces)."""
    return ~text.rlike(r"(?U)\S")


def article_reason(valid_from=VALID_FROM, valid_to=VALID_TO) -> Column:
    p = F.col("published_at")
    return (
        F.when(p.isNull(), F.lit("missing_published_at"))
        .when((p < F.lit(valid_from).cast("timestamp_ntz")) | (p >= F.lit(valid_to).cast("timestamp_ntz")),
              F.lit("out_of_range_published_at"))
        .otherwise(F.lit("valid"))
    )


def latest_articles(raw: DataFrame, count_col: str = "deliveries") -> DataFrame:
    """One row per article_id: its latest delivery, delivery count and validation reason.

    Rows already carrying a ``deliveries`` count (a curated snapshot) weigh that many.
    """
    weight = F.col(count_col) if count_col in raw.columns else F.lit(1).cast("long")
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS[1:]])
    latest = (
        raw.filter(F.col("article_id").isNotNull())
        .repartition("article_id")
        .groupBy("article_id")
        .agg(F.min_by(row, article_order()).alias("r"), F.sum(weight).alias(count_col))
        .select("article_id", "r.*", count_col)
    )
    return latest.withColumn("reason", article_reason())


def enrich(articles: DataFrame) -> DataFrame:
    """Add the publication day (wall clock, no zone shift), the article text and its blank flag."""
    text = full_text()
    return articles.withColumns({
        "day": F.to_date(F.col("published_at")),
        "full_text": text,
        "is_blank": is_blank(text),
    })


def clean_articles(raw: DataFrame) -> DataFrame:
    """One row per article whose latest delivery has a valid publication time."""
    latest = latest_articles(raw).filter(F.col("reason") == "valid")
    return enrich(latest).select(*CLEAN_COLUMNS)


def quarantined_articles(raw: DataFrame) -> DataFrame:
    latest = latest_articles(raw).filter(F.col("reason") != "valid")
    return enrich(latest).select(*CLEAN_COLUMNS, "reason")


def score_order() -> Column:
    """Ascending sort key whose minimum is an article's latest classifier output."""
    conf = F.col("confidence")
    ok = present(conf)
    return F.struct(
        (-F.unix_micros(F.col("scored_at"))).alias("t"),
        (1 - ok.cast("int")).alias("cmiss"),
        (-F.when(ok, conf).otherwise(F.lit(0.0))).alias("c"),
        _nulls_first("label").alias("l"),
        _nulls_first("model").alias("m"),
    )


def latest_scores(scores: DataFrame, count_col: str = "scores") -> DataFrame:
    """One row per article_id: its latest score row (kept even when it failed) and a row count."""
    weight = F.col(count_col) if count_col in scores.columns else F.lit(1).cast("long")
    row = F.struct(F.col("model"), F.col("label"), F.col("confidence"), F.col("scored_at"))
    return (
        scores.filter(F.col("article_id").isNotNull())
        .repartition("article_id")
        .groupBy("article_id")
        .agg(F.min_by(row, score_order()).alias("r"), F.sum(weight).alias(count_col))
        .select("article_id", "r.*", count_col)
    )


def polarity(label: Column, confidence: Column) -> Column:
    """+confidence for 'positive', -confidence for 'negative', 0 for other labels, NULL unscored."""
    return (
        F.when(label.isNull() | ~present(confidence), F.lit(None).cast("double"))
        .when(label == "positive", confidence)
        .when(label == "negative", -confidence)
        .otherwise(F.lit(0.0))
    )


def scored_news(clean: DataFrame, scores: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank clean articles with their latest score, signed polarity and the ``extra`` columns.

    A failed latest score (NULL label or confidence) leaves the article unscored; an older
    score does not stand in.
    """
    latest = latest_scores(scores).select("article_id", "label", "confidence")
    ok = latest.filter(F.col("label").isNotNull() & present("confidence"))
    arts = clean.filter(~F.col("is_blank")).select("article_id", "symbol", "day", "full_text", *extra)
    joined = arts.join(ok, "article_id", "left")
    return joined.withColumn("polarity", polarity(F.col("label"), F.col("confidence"))).select(
        "article_id", "symbol", "day", "full_text", "label", "confidence", "polarity", *extra)
