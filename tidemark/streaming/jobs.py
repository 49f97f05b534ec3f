"""Streaming jobs over the news feed and classifier outputs.

Each job reads its tables as file streams, runs until all available input is processed, and
returns the final result as a batch DataFrame. Re-running with the same ``out`` folder resumes
from the checkpoint: already processed files are not read again and keys are never doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import articles as art
from tidemark.session import run_dir
from tidemark.sources.snapshots import committed_snapshots, write_once
from tidemark.streaming import latest_state as ls

STREAM_ARTICLE_COLUMNS = ["article_id", "symbol", "published_at", "day", "title", "description", "source",
                          "url", "ingested_at"]


def _root(spark, out, name):
    return out.rstrip("/") if out else run_dir(spark, name)


def stream_news_ingest(spark: SparkSession, folder: str, out: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Curated articles from the streaming feed; invalid latest deliveries are quarantined.

    The quarantine is written once for each state of the stream, under ``quarantine/batch=<last batch>``;
    the latest one counts. A restart without new input finds it there and writes nothing.
    """
    root = _root(spark, out, "stream_news_ingest")
    latest = ls.stream_articles(spark, folder, f"{root}/state", files_per_batch)
    latest = art.enrich(latest.withColumn("reason", art.article_reason()))
    invalid = latest.filter(F.col("reason") != "valid").select(*STREAM_ARTICLE_COLUMNS, "deliveries", "reason")
    last = committed_snapshots(spark, f"{root}/state/changes")[-1]
    write_once(spark, f"{root}/quarantine/batch={last}", lambda t: invalid.write.mode("errorifexists").parquet(t))
    return latest.filter(F.col("reason") == "valid").select(*STREAM_ARTICLE_COLUMNS)


def stream_daily_article_counts(spark: SparkSession, folder: str, out: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Distinct valid articles per symbol in one-day tumbling windows of publication time."""
    root = _root(spark, out, "stream_daily_article_counts")
    latest = ls.stream_articles(spark, folder, f"{root}/state", files_per_batch)
    valid = latest.filter(art.article_reason() == "valid")
    win = F.window(F.col("published_at"), "1 day")
    counts = valid.groupBy("symbol", win.alias("w")).agg(F.count_distinct("article_id").alias("articles"))
    return counts.select("symbol", F.to_date(F.col("w.start")).alias("day"), "articles")


def stream_daily_sentiment(spark: SparkSession, folder: str, out: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Daily mean polarity and confidence of scored articles as articles and scores stream in."""
    root = _root(spark, out, "stream_daily_sentiment")
    st = ls.stream_articles_and_scores(spark, folder, f"{root}/state", files_per_batch)
    df = st.filter(F.col("a").isNotNull()).select("article_id", "a.*", F.col("s.label").alias("label"),
                                                   F.col("s.confidence").alias("confidence"))
    df = art.enrich(df.withColumn("reason", art.article_reason()))
    df = df.filter((F.col("reason") == "valid") & ~F.col("is_blank"))
    df = df.withColumn("polarity", art.polarity(F.col("label"), F.col("confidence"))).filter(
        F.col("polarity").isNotNull())
    return df.groupBy("symbol", "day").agg(
        F.avg("polarity").alias("avg_polarity"), F.avg("confidence").alias("avg_confidence"),
        F.count(F.lit(1)).alias("scored_articles"))
