"""Cases that only larger, later or repeated input shows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.ranking import global_row_number
from tidemark.functions.recurrence import ema_columns
from tidemark.operators import models, scoring
from tidemark.operators.significance import wilcoxon_signed_rank
from tidemark.plans import incremental, jobs, pipeline
from tidemark.sources import tables
from tidemark.sources.snapshots import committed_snapshots
from tidemark.streaming import jobs as streams


def test_row_numbers_of_a_wide_table_are_a_permutation(spark):
    df = spark.range(200_000).select(F.format_string("S%06d", "id").alias("symbol"), F.pmod(F.xxhash64("id"), F.lit(
        997)).alias("v"), F.sha2(F.col("id").cast("string"), 512).alias("payload")).repartition(16)
    got = global_row_number(df, [F.desc("v"), F.col("symbol")])
    r = got.agg(F.count("*"), F.countDistinct("row_number"), F.min("row_number"), F.max("row_number")).first()
    assert tuple(r) == (200_000, 200_000, 1, 200_000)


def test_signed_rank_sum_over_many_pairs(spark):
    d = np.random.default_rng(1).normal(0.1, 1.0, 60_000)
    df = spark.createDataFrame([(f"S{i}", float(v)) for i, v in enumerate(d)], "symbol string, d double").repartition(12)
    ranks = np.argsort(np.argsort(np.abs(d))) + 1
    r = wilcoxon_signed_rank(df).first()
    assert (r.n_nonzero, r.w_plus, r.w_minus) == (60_000, ranks[d > 0].sum(), ranks[d < 0].sum())


def test_long_exponential_average_keeps_its_history(spark):
    n, span = 200_000, 100_000
    df = spark.range(n).select(F.lit("A").alias("symbol"), F.col("id").alias("pos"), F.col("id").cast("double").alias("x"))
    last = ema_columns(df, [("x", span, "slow"), ("x", 10, "fast")]).filter(F.col("pos") == n - 1).first()
    want = {}
    for name, s in (("slow", span), ("fast", 10)):
        a, e = 2.0 / (s + 1), 0.0
        for x in range(1, n):
            e = (1 - a) * e + a * x
        want[name] = e
    assert abs(last.slow / want["slow"] - 1) < 1e-9 and abs(last.fast / want["fast"] - 1) < 1e-9


def named_scorer(name):
    def build():
        class Scorer:
            def __call__(self, texts):
                return ["neutral"] * len(texts), [1.0] * len(texts)
        Scorer.name = name
        return Scorer()
    return build


def test_each_call_uses_its_own_classifier(spark):
    df = spark.createDataFrame([(1, "text")], "article_id long, full_text string")
    assert [scoring.score_texts(df, named_scorer(n)).first().model for n in "ABC"] == ["A", "B", "C"]


def test_lexicon_reads_whole_texts(spark):
    df = spark.createDataFrame([(1, "word " * 2000 + "profit")], "article_id long, full_text string")
    assert scoring.score_texts(df).first().label == "positive"


def test_checkpoint_without_any_hit_holds_the_first_epoch():
    x, y = np.random.default_rng(0).normal(size=(64, 3)), np.ones(64, int)
    fit = lambda epochs: models.fit_logistic(x, y, x[:0], y[:0], models.TrainConfig(max_epochs=epochs), 20, 7)[1]
    assert fit(6)[0] == 1 and np.array_equal(fit(6)[1], fit(1)[1])


def test_second_cut_off_and_late_batches_count_once(spark, sf0001, scratch):
    days = [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2020, 2022)]
    whole = jobs.ingest_daily_bars(spark, sf0001)
    for day in [*days, days[0]]:
        got = incremental.upsert_daily_bars(spark, sf0001, day, scratch)
        assert got.exceptAll(whole.select(*got.columns)).count() == 0 and got.count() == whole.count()
    raw = spark.read.parquet(f"{sf0001}/daily_bars.parquet")
    for name in ("b", "a", "b"):
        part = raw.filter(F.pmod(F.xxhash64("trade_date", "loaded_at"), F.lit(2)) == (name == "a").__int__())
        state = incremental.apply_bar_batch(spark, f"{scratch}/own", name, part)
    assert state.agg(F.sum("deliveries")).first()[0] == raw.count()


def test_refresh_replaces_only_the_symbols_present(spark, scratch):
    from tidemark.sources.curated import refresh_by_symbol

    table = lambda rows: spark.createDataFrame(rows, "symbol string, v int")
    refresh_by_symbol(spark, table([("A", 1), ("A", 2), ("B", 3)]), f"{scratch}/t")
    got = refresh_by_symbol(spark, table([("A", 9), ("C", 4)]), f"{scratch}/t")
    assert sorted(map(tuple, got.collect())) == [("A", 9), ("B", 3), ("C", 4)]


def test_uplift_by_outcome_by_hand(spark):
    from tidemark.operators.compare import uplift_by_outcome

    uplift = spark.createDataFrame([("A", 0.5, 0.1), ("B", 0.7, 0.3), ("C", 0.6, 1e-14), ("D", 0.4, None)],
                                   "symbol string, baseline_accuracy double, improvement double")
    returns = spark.createDataFrame([("A", None), ("A", 1.0), ("A", 3.0), ("B", None)], "symbol string, log_return double")
    news = spark.createDataFrame([("A",), ("A",), ("A",)], "symbol string")
    got = {r.outcome: tuple(round(v, 9) if v is not None else None for v in r[1:])
           for r in uplift_by_outcome(uplift, returns, news).collect()}
    assert got == {"improved": (2, 0.2, 0.6, round(2**0.5, 9), 0.5), "unchanged": (1, 0.0, 0.6, None, None)}


@pytest.mark.parametrize("job", ["stream_daily_sentiment", "stream_news_ingest", "stream_daily_article_counts"])
def test_many_files_stream_in_few_batches(spark, scratch, job):
    # invented articles in 20 files; the first one is delivered again at the end
    at = dt.datetime(2021, 5, 3, 9)
    news = [(i % 19, "A", at, f"title {i}", None, None, "u", at.replace(tzinfo=dt.timezone.utc) + dt.timedelta(i)) for i in range(20)]
    scores = [(i, "m", "positive", 0.5, at.replace(tzinfo=dt.timezone.utc)) for i in range(19)]
    for name, rows in (("news_articles", news), ("article_scores", scores)):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).repartition(20).write.parquet(f"{scratch}/{name}.parquet")
    got = getattr(streams, job)(spark, scratch, out=f"{scratch}/out")
    if job == "stream_news_ingest":
        assert {r.article_id: r.title for r in got.collect()} == {0: "title 19"} | {i: f"title {i}" for i in range(1, 19)}
    else:
        assert [r[-1] for r in got.collect()] == [19]
    assert 1 < len(committed_snapshots(spark, f"{scratch}/out/state/changes")) <= 9


def test_refreshed_tables_do_not_need_a_file_for_each_symbol(spark, scratch):
    # invented bars of 40 symbols, without any news
    at = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    bars = [(f"S{i:02d}", dt.date(2021, 1, 4), 1.0, 1.0, 1.0, 1.0, 5, at) for i in range(40)]
    for name, rows in (("daily_bars", bars), ("news_articles", []), ("article_scores", [])):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert incremental.daily_refresh(spark, scratch, out=f"{scratch}/out").filter("stage = 'bars'").first().rows == 40
    stored = spark.read.parquet(f"{scratch}/out/run=*/bars/attempt=*")
    assert stored.select("symbol").distinct().count() == 40 and len(stored.inputFiles()) < 10


def test_news_joins_bars_before_they_become_features(spark, sf0001, capsys):
    # the join deals its rows out anew, so it should get five values a bar and not forty
    pipeline.merged(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.index("Window") < plan.index("Join")
