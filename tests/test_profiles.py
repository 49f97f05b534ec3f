"""Profiles, label counts and approximate statistics on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import models, profile


def test_approximate_article_counts(spark):
    day = dt.datetime(2023, 6, 1, 23, 59)
    rows = [(i % 20_000, "BIG", day) for i in range(30_000)] + [(7, "ONE", day), (7, "ONE", day), (8, "ONE", None)]
    df = spark.createDataFrame(rows, "article_id long, symbol string, published_at timestamp_ntz")
    got = {r.symbol: r for r in profile.approx_daily_article_counts(df).collect()}
    assert (got["ONE"].exact_rows, got["ONE"].articles_approx, got["ONE"].day) == (2, 1, dt.date(2023, 6, 1))
    assert got["BIG"].exact_rows == 30_000
    assert got["BIG"].articles_approx == pytest.approx(20_000, rel=0.05)


def test_null_counts_take_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, None)], "x double, s string")
    got = {r.column_name: (r.missing, r.rows) for r in profile.null_counts(df).collect()}
    assert got == {"x": (2, 3), "s": (2, 3), "total": (4, 3)}


def test_run_status_counts_each_outcome(spark):
    coverage = spark.createDataFrame([("A", 5, 3), ("B", 5, 2), ("C", 5, 0)], "symbol string, bar_days long, articles long")
    features = spark.createDataFrame([("A",), ("A",)], "symbol string")
    got = {r.status: (r.symbols, r.days) for r in profile.run_status(coverage, features).collect()}
    assert got == {"success": (1, 2), "no_scored_news": (1, 0), "no_news": (1, 0)}


def test_approximate_quartiles(spark):
    df = spark.createDataFrame([("A", float(i)) for i in range(1, 102)] + [("A", None)], "symbol string, x double")
    got = profile.approx_quantiles(df, "symbol", ["x"]).first()
    assert (got.n, got.p25, got.p50, got.p75) == (101, 26.0, 51.0, 76.0)


def test_prediction_from_a_checkpoint(spark):
    day = dt.date(2023, 6, 1)
    scaled = spark.createDataFrame([("v", "A", day, [[1.0, 2.0], [3.0, 4.0]], 1, "test"), ("v", "B", day, [[0.0, 0.0], [0.0, 0.0]], 0, "test"),
                                    ("v", "A", day, [[9.0, 9.0], [9.0, 9.0]], 1, "train")],
                                   "variant string, symbol string, date date, x array<array<double>>, target int, split string")
    stored = spark.createDataFrame([("v", "A", [1.0, -1.0, 1.0, -1.0], 3.0), ("v", "B", [1.0] * 4, 0.0)],
                                   "variant string, symbol string, weights array<double>, bias double")
    got = {r.symbol: (r.prob, r.pred) for r in models.predict_direction(scaled, stored).collect()}
    assert got == {"A": (pytest.approx(0.7310585786300049), 1), "B": (0.5, 0)}
