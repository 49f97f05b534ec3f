"""One model over all symbols, trained on the past only."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidemark.operators import shared_model
from tidemark.plans import jobs
from tidemark.sources import tables


def test_alternating_prices_are_foreseen_in_every_year(spark, scratch):
    # invented bars: the close alternates, so the past tells the next day
    days = [d for i in range(1000) if (d := dt.date(2018, 6, 1) + dt.timedelta(i)).weekday() < 5]
    landed = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(s, d, 100.5, 101.5, 99.5, 100.0 + (i + k) % 2, 1000 + i % 7, landed) for k, s in enumerate("AB") for i, d in enumerate(days)]
    spark.createDataFrame(rows, tables.DAILY_BARS).write.parquet(f"{scratch}/daily_bars.parquet")
    for name in ("news_articles", "article_scores"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    got = jobs.walk_forward_evaluation(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r.variant, r.year) for r in got) == [(v, y) for v in ("baseline", "sentiment") for y in (2019, 2020, 2021)]
    assert all(r.accuracy >= 0.95 and r.symbols == 2 for r in got)


def test_only_labels_known_before_the_year_train(spark):
    day = lambda text: dt.date.fromisoformat(text)
    rows = [("v", s, day(d), [[float(i)]], i % 2) for s in "AB" for i, d in enumerate(["2019-12-30", "2019-12-31", "2020-01-02", "2021-01-04"])]
    windows = shared_model.dated_windows(spark.createDataFrame(rows, "variant string, symbol string, date date, x array<array<double>>, target int"))
    past, ahead = shared_model.split_at(windows, 2020)
    assert spark_rows(past.select("symbol", F.col("date").cast("string"))) == [("A", "2019-12-30"), ("B", "2019-12-30")]
    assert spark_rows(ahead.select("symbol", F.col("date").cast("string"))) == [("A", "2020-01-02"), ("B", "2020-01-02")]


def test_models_of_all_years_equal_those_trained_alone(spark):
    # invented features: the second hints at the label, the third is constant
    chance, length = np.random.default_rng(3), 3
    days = [dt.date(2019, 9, 2) + dt.timedelta(7 * i) for i in range(90)]
    rows, samples = [], []
    for symbol in "ABC":
        x, y = chance.normal(5.0, 2.0, (len(days), 4)), chance.integers(0, 2, len(days))
        x[:-1, 1] += y[1:]
        x[:, 2] = 0.1
        for i, day in enumerate(days):
            is_sample = i >= length and i != 50
            rows.append((symbol, day, x[i].tolist(), int(y[i]), "train" if is_sample else None))
            if is_sample:
                samples += [(v, symbol, day, x[i - length:i, :n].tolist(), int(y[i])) for v, n in (("few", 3), ("all", 4))]
    blocks = shared_model.year_blocks(spark.createDataFrame(rows, "symbol string, date date, features array<double>, target int, split string"), length)
    models = shared_model.train_years(blocks, {"few": 3, "all": 4}, length)
    scored = {(r.variant, r.symbol, r.date): r.prob for r in shared_model.score_years(blocks, models, length).collect()}
    windows = shared_model.dated_windows(spark.createDataFrame(samples, "variant string, symbol string, date date, x array<array<double>>, target int")).cache()
    got = {(m.variant, m.year): m for m in models.collect()}
    assert set(got) == {(v, y) for v in ("few", "all") for y in (2020, 2021)}
    want = {}
    for (variant, year), m in got.items():
        past, ahead = shared_model.split_at(windows.filter(F.col("variant") == variant), year)
        alone = shared_model.train(past)
        assert m.train_samples == past.count()
        assert m.weights == pytest.approx(alone.coefficients.toArray().tolist(), abs=1e-5) and m.intercept == pytest.approx(alone.intercept, abs=1e-4)
        want |= {(r.variant, r.symbol, r.date): r.prob for r in shared_model.score(ahead, alone).collect()}
    assert scored == pytest.approx(want, abs=1e-5)
