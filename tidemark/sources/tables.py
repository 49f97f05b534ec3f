"""Explicit schemas and readers for the raw delivery tables.

Every table is read with its declared schema, never inferred, so a file with a different
layout fails at the scan instead of producing silently coerced columns. Parquet keeps NaN
distinct from NULL in double columns. ``published_at`` is local exchange wall-clock time and
is read as ``timestamp_ntz`` so no session time zone ever shifts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CANDLES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("candle_start", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ARTICLE_SCORES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

FORECASTS = T.StructType([
    T.StructField("forecast_id", T.LongType()),
    T.StructField("variant", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("prob_up", T.DoubleType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("scored_at", T.TimestampType()),
])

TRAINING_LOG = T.StructType([
    T.StructField("variant", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("train_acc", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_acc", T.DoubleType()),
    T.StructField("train_rows", T.IntegerType()),
    T.StructField("val_rows", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "daily_bars": DAILY_BARS,
    "news_articles": NEWS_ARTICLES,
    "article_scores": ARTICLE_SCORES,
    "candles": CANDLES,
    "listings": LISTINGS,
    "forecasts": FORECASTS,
    "training_log": TRAINING_LOG,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``{folder}/{name}.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_bars")


def read_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_articles")


def read_article_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "article_scores")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecasts")


def read_training_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "training_log")
