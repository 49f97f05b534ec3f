"""Lazy builders of the shared stages, from a folder of raw delivery tables.

Each builder returns a DataFrame plan; nothing is computed until an action or a write. Jobs
that must persist their result (see ``jobs``) write these plans and read the written table
back, which also cuts the lineage for later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import articles as art
from tidemark.operators import bars as bar
from tidemark.operators import compare as cmp
from tidemark.operators import dataset as ds
from tidemark.operators import evaluation as ev
from tidemark.operators import indicators as ind
from tidemark.operators import sentiment as sen
from tidemark.session import materialize
from tidemark.sources import tables


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bar.clean_bars(tables.read_daily_bars(spark, folder))


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    return art.clean_articles(tables.read_news_articles(spark, folder))


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    return ind.price_features(clean_bars(spark, folder))


def scored_news(spark: SparkSession, folder: str) -> DataFrame:
    return art.scored_news(clean_articles(spark, folder), tables.read_article_scores(spark, folder))


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sen.daily_sentiment(scored_news(spark, folder))


def news_features(spark: SparkSession, folder: str) -> DataFrame:
    daily = sen.daily_news(clean_articles(spark, folder), tables.read_article_scores(spark, folder))
    return sen.news_features_from_daily(daily)


def merged(spark: SparkSession, folder: str) -> DataFrame:
    """Price features with the day's news; the news joins the narrow bars, before they become 40 features."""
    bars = clean_bars(spark, folder).select("symbol", "trade_date", *ind.BAR_VALUES)
    return ind.price_features(sen.merge_price_news(bars, news_features(spark, folder)), sen.NEWS_FEATURES)


# ---- forecast evaluation and variant comparison ------------------------------------------------

def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return ev.usable_predictions(tables.read_forecasts(spark, folder))


def results(spark: SparkSession, folder: str) -> DataFrame:
    """The per (variant, symbol) results table evaluated from issued forecasts."""
    return ev.evaluate(predictions(spark, folder), tables.read_training_log(spark, folder))


def comparison(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.comparison_report(results(spark, folder), tables.read_listings(spark, folder))


def accuracy_differences(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.accuracy_differences(results(spark, folder))


# ---- training sets ----------------------------------------------------------------------------

def training_samples(spark: SparkSession, folder: str) -> DataFrame:
    return ds.training_samples(merged(spark, folder))


def scaler(spark: SparkSession, folder: str) -> DataFrame:
    return ds.fit_scaler(materialize(spark, merged(spark, folder)))


def scaled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ds.scaled_rows(materialize(spark, merged(spark, folder)))


def scaled_samples(spark: SparkSession, folder: str) -> DataFrame:
    return ds.scaled_training_samples(materialize(spark, merged(spark, folder)))
