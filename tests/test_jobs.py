"""Whole jobs: merges equal rebuilds, re-runs change nothing, streams equal batch results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import articles as art
from tidemark.operators import models as mdl
from tidemark.plans import incremental as inc
from tidemark.plans import jobs
from tidemark.plans import pipeline as pipe
from tidemark.sources import csv_export, tables
from tidemark.streaming import jobs as streams


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_bars_equals_full_ingest_and_is_idempotent(spark, sf001, scratch):
    first = inc.upsert_daily_bars(spark, sf001, out=f"{scratch}/u")
    again = inc.upsert_daily_bars(spark, sf001, out=f"{scratch}/u")
    assert _same(first, pipe.clean_bars(spark, sf001)) and _same(first, again)


def test_upsert_scores_equals_full_resolution(spark, sf001, scratch):
    got = inc.upsert_article_scores(spark, sf001, out=f"{scratch}/s")
    want = art.latest_scores(tables.read_article_scores(spark, sf001)).select(*art.SCORE_COLUMNS)
    assert _same(got, want)


def _assert_features_equal_rebuild(spark, folder, extended):
    got, want = extended.toPandas(), pipe.price_features(spark, folder).toPandas()
    got = got.sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    want = want.sort_values(["symbol", "trade_date"]).reset_index(drop=True)
    assert len(got) == len(want)
    num = [c for c in want.columns if c not in ("symbol", "trade_date", "target")]
    assert np.allclose(got[num].to_numpy(float), want[num].to_numpy(float), rtol=1e-9, atol=1e-9)
    assert got["symbol"].tolist() == want["symbol"].tolist() and got["trade_date"].tolist() == want["trade_date"].tolist()
    assert got["target"].fillna(-1).tolist() == want["target"].fillna(-1).tolist()


def test_incremental_features_equal_rebuild(spark, sf001, scratch):
    _assert_features_equal_rebuild(spark, sf001, inc.price_features_incremental(spark, sf001, out=f"{scratch}/p"))
    again = inc.price_features_incremental(spark, sf001, dt.date(2022, 6, 1), out=f"{scratch}/p")
    _assert_features_equal_rebuild(spark, sf001, again)


def test_later_extensions_resume_without_old_bars(spark, sf001, scratch):
    bars = tables.read_daily_bars(spark, sf001)
    first, second = dt.date(2022, 1, 3), dt.date(2023, 3, 1)
    bars.filter(F.col("trade_date") < second).write.parquet(f"{scratch}/early/daily_bars.parquet")
    bars.filter(F.col("trade_date") >= second).write.parquet(f"{scratch}/late/daily_bars.parquet")
    inc.price_features_incremental(spark, f"{scratch}/early", first, out=f"{scratch}/p")
    got = inc.price_features_incremental(spark, f"{scratch}/late", second, out=f"{scratch}/p")
    _assert_features_equal_rebuild(spark, sf001, got)


def test_daily_refresh_is_repeatable(spark, sf0001, scratch):
    a = {r.stage: r.rows for r in inc.daily_refresh(spark, sf0001, out=f"{scratch}/r").collect()}
    b = {r.stage: r.rows for r in inc.daily_refresh(spark, sf0001, out=f"{scratch}/r").collect()}
    assert a == b and a["merged"] == pipe.merged(spark, sf0001).count()


def test_streams_equal_batch(spark, sf001, scratch):
    s = streams.stream_news_ingest(spark, sf001, out=f"{scratch}/n")
    b = pipe.clean_articles(spark, sf001).select(*streams.STREAM_ARTICLE_COLUMNS)
    assert _same(s, b)
    # resuming from the checkpoint reads nothing new and doubles nothing
    quarantined = spark.read.parquet(f"{scratch}/n/quarantine").count()
    again = streams.stream_news_ingest(spark, sf001, out=f"{scratch}/n")
    assert _same(again, b) and spark.read.parquet(f"{scratch}/n/quarantine").count() == quarantined > 0


def test_news_csv_round_trip(spark, scratch):
    from tests.conftest import data_root
    odd = f"{data_root()}/odd"
    raw = tables.read_news_articles(spark, odd)
    counts = csv_export.export_by_symbol(raw, f"{scratch}/csv", files_per_key=3)
    back = csv_export.read_symbol_csv(spark, f"{scratch}/csv", tables.NEWS_ARTICLES)
    assert _same(raw, back)
    assert counts.agg({"rows": "sum"}).first()[0] == raw.count()


def test_learner_is_repeatable_and_finds_signal():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 8))
    y = (x[:, 0] + 0.2 * rng.normal(size=600) > 0).astype(int)
    cfg = mdl.TrainConfig(max_epochs=30, learning_rate=0.01)
    h1, (e1, w1, b1) = mdl.fit_logistic(x[:400], y[:400], x[400:], y[400:], cfg, 10, 42)
    h2, (e2, w2, b2) = mdl.fit_logistic(x[:400], y[:400], x[400:], y[400:], cfg, 10, 42)
    assert h1 == h2 and e1 == e2 and np.array_equal(w1, w2)
    assert max(h[4] for h in h1) > 0.85
    noise = rng.integers(0, 2, size=600)
    hn, _ = mdl.fit_logistic(x[:400], noise[:400], x[400:], noise[400:], cfg, 10, 42)
    assert max(h[4] for h in hn) < 0.65


def test_run_experiment_isolates_failures(spark, sf0001, scratch):
    res = jobs.run_experiment(spark, sf0001, out=f"{scratch}/e")
    rows = res.collect()
    assert rows and {r.status for r in rows} <= {"ok", "skipped", "failed"}
    for r in rows:
        if r.status != "ok":
            assert r.accuracy is None
        else:
            assert 0.0 <= r.accuracy <= 1.0 and r.best_epoch >= 1


def test_streams_resume_across_arrivals(spark, sf001, scratch):
    """Deliveries arrive in three files in ingestion order; the job runs after the first file and
    again after the rest, resuming from its checkpoint; the result equals the batch curation."""
    from pyspark.sql import functions as F
    land = f"{scratch}/landing"
    news = tables.read_news_articles(spark, sf001)
    scores = tables.read_article_scores(spark, sf001)
    bounds = news.agg(F.percentile_approx(F.unix_micros("ingested_at"), [0.33, 0.66]).alias("q")).first()["q"]
    t = F.unix_micros("ingested_at")
    parts = [news.filter(t <= bounds[0]), news.filter((t > bounds[0]) & (t <= bounds[1])), news.filter(t > bounds[1])]
    parts[0].write.parquet(f"{land}/news_articles.parquet/part=0")
    scores.write.parquet(f"{land}/article_scores.parquet/part=0")
    out = f"{scratch}/stream"
    first = streams.stream_daily_sentiment(spark, land, out=out, files_per_batch=1)
    assert first.count() > 0
    for i, p in enumerate(parts[1:], start=1):
        p.write.parquet(f"{land}/news_articles.parquet/part={i}")
    final = streams.stream_daily_sentiment(spark, land, out=out, files_per_batch=1)
    scored = pipe.scored_news(spark, sf001).filter("polarity is not null")
    want = scored.groupBy("symbol", "day").agg(F.avg("polarity").alias("p"), F.count(F.lit(1)).alias("n"))
    got = final.select("symbol", "day", F.col("avg_polarity").alias("p"), F.col("scored_articles").alias("n"))
    j = got.join(want, ["symbol", "day"], "full_outer")
    assert j.filter(got.p.isNull() | want.p.isNull() | (F.abs(got.p - want.p) > 1e-12) | (got.n != want.n)).count() == 0


def test_pluggable_learner_and_failure_isolation(spark):
    """A custom learner runs per group; a group whose learner raises is reported, not fatal."""
    import datetime as dt
    rows = []
    for sym in ("AAA", "BAD"):
        for i in range(30):
            rows.append(("baseline", sym, dt.date(2023, 1, 1) + dt.timedelta(days=i),
                         [[float(i % 3), 1.0]] * 2, i % 2, "train"))
    scaled = spark.createDataFrame(rows, "variant string, symbol string, date date, x array<array<double>>, "
                                         "target int, split string")

    def learner(x_tr, y_tr, x_va, y_va, cfg, patience, seed):
        if x_tr[0, 1] == 1.0 and len(y_tr) and seed == mdl.group_seed(cfg.seed, "baseline", "BAD"):
            raise ValueError("made-up failure for the test")
        w = np.zeros(x_tr.shape[1])
        return [(1, 0.69, 0.5, 0.69, 0.5)], (1, w, 0.0)

    out = mdl.train_direction_models(scaled, mdl.TrainConfig(learner=learner)).collect()
    by = {r.symbol: r for r in out}
    assert by["AAA"].status == "ok" and by["AAA"].is_best and by["AAA"].epoch == 1
    assert by["BAD"].status == "failed" and "made-up failure" in by["BAD"].error
