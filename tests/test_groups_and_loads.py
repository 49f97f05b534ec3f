"""Tests per experiment equal single tests; curated tables follow every later delivery."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, spark_rows
from tidemark.operators import bars, compare, significance
from tidemark.plans import jobs
from tidemark.sources import curated, tables
from tidemark.sources.snapshots import new_attempt

DAY = dt.date(2020, 1, 1)


def signed_rank(d):
    """w_stat and the two-sided p-value of a signed-rank test by its definition."""
    d = [x for x in d if x]
    if not d:
        return None, None
    size = sorted(abs(x) for x in d)
    rank = lambda x: (size.index(abs(x)) + 1 + size.index(abs(x)) + size.count(abs(x))) / 2
    w = min(sum(rank(x) for x in d if x > 0), sum(rank(x) for x in d if x < 0))
    sums = {0.0: 1}
    for x in d:
        sums = {s: sums.get(s, 0) + sums.get(s - rank(x), 0) for s in {*sums, *(s + rank(x) for s in sums)}}
    return w, min(1.0, 2 * sum(n for s, n in sums.items() if s <= w) / 2 ** len(d))


def test_tied_differences_narrow_the_normal_approximation(spark):
    rng = random.Random(5)
    d = [rng.randrange(-6, 12) / 10 for _ in range(90)]
    sizes = [abs(x) for x in d if x]
    n = len(sizes)
    below = lambda x: sum(s < abs(x) for s in sizes) + (sizes.count(abs(x)) + 1) / 2
    w = min(sum(below(x) for x in d if x > 0), sum(below(x) for x in d if x < 0))
    variance = n * (n + 1) * (2 * n + 1) / 24 - sum(sizes.count(s) ** 3 - sizes.count(s) for s in set(sizes)) / 48
    r = significance.wilcoxon_signed_rank(spark.createDataFrame([(f"S{i}", x) for i, x in enumerate(d)], "symbol string, d double")).first()
    assert (r.n_nonzero, r.w_stat) == (n, w)
    assert r.p_value == pytest.approx(math.erfc(abs(w - n * (n + 1) / 4) / variance**0.5 / 2**0.5))


def test_many_experiments_in_one_job_equal_single_runs(spark):
    rng = random.Random(1)
    data = {g: [round(rng.choice([0, 0.1, -0.1, 0.25, rng.gauss(0.05, 0.2)]), 12) for _ in range(rng.randrange(1, 14))] for g in range(1000)}
    data |= {1000: [0.0, 0.0], 1001: [0.3] * 5, 1002: [rng.gauss(0.01, 1) for _ in range(80)]}
    df = spark.createDataFrame([(g, f"S{i}", float(x)) for g, d in data.items() for i, x in enumerate(d)], "g int, symbol string, d double")
    got = {r.g: r for r in significance.gain_tests(df, ["g"]).collect()}
    assert got.keys() == data.keys()
    for g, d in data.items():
        r = got[g]
        assert (r.n, r.wins, r.losses, r.ties) == (len(d), sum(x > 0 for x in d), sum(x < 0 for x in d), d.count(0))
        sd = np.std(d, ddof=1) if len(d) > 1 else 0
        assert r.t_stat == (pytest.approx(np.mean(d) / (sd / len(d) ** 0.5)) if sd > 1e-12 else None)
        assert r.d_value == (pytest.approx(np.mean(d) / sd) if sd > 1e-12 else None)
        if g != 1002:
            assert (r.w_stat, r.w_p_value) == pytest.approx(signed_rank(d))
    tests = {"t": significance.paired_t_test, "w": significance.wilcoxon_signed_rank, "s": significance.sign_test,
             "d": significance.cohens_d, "i": significance.mean_diff_interval}
    some = df.filter(F.col("g").isin(1, 1000, 1002))
    for test in tests.values():
        single = [r for g in (1, 1000, 1002) for r in spark_rows(test(df.filter(F.col("g") == g)))]
        assert sorted(single, key=repr) == spark_rows(test(some, by=["g"]).drop("g"))


def test_months_stand_alone_and_variants_swap(spark, sf001):
    whole = {r.month: r for r in jobs.gain_by_month(spark, sf001).collect()}
    assert whole and all(r.wins + r.losses + r.ties == r.n for r in whole.values())
    usable = jobs.pipe.predictions(spark, sf001).withColumn("month", F.trunc("target_date", "month"))
    month = sorted(whole)[2]
    alone = usable.filter(F.col("month") == F.lit(month))
    assert rows(significance.gain_tests(compare.monthly_gains(alone), ["month"]).collect()) == rows([whole[month]])
    swapped = alone.withColumn("variant", F.when(F.col("variant") == "baseline", "sentiment").otherwise("baseline"))
    back = significance.gain_tests(compare.monthly_gains(swapped), ["month"]).first()
    assert back.mean_diff == pytest.approx(-whole[month].mean_diff) and back.w_p_value == pytest.approx(whole[month].w_p_value)


def bar_row(symbol, day, close, landed, volume=5):
    at = dt.datetime(2021, 1, landed, 9, tzinfo=dt.timezone.utc)
    return symbol, DAY + dt.timedelta(day), 1.0, 2.0, 1.0, close, volume, at


def deliver(spark, folder, data):
    spark.createDataFrame(data, tables.DAILY_BARS).write.parquet(f"{folder}/daily_bars.parquet")
    return folder


def test_each_bar_stands_in_one_table_after_corrections(spark, scratch):
    first = [bar_row("A", 0, None, 1), bar_row("A", 1, 2.0, 1), bar_row("B", 0, 3.0, 1), bar_row("C", 0, 4.0, 1)]
    later = [bar_row("A", 0, 2.5, 2), bar_row("B", 0, -3.0, 2)]
    out = f"{scratch}/out"
    jobs.ingest_daily_bars(spark, deliver(spark, f"{scratch}/1", first), out)
    clean = jobs.ingest_daily_bars(spark, deliver(spark, f"{scratch}/2", first[:3] + later), out)
    quarantine = curated.read_curated(spark, f"{out}/bars_quarantine", bars.quarantined_bars(clean).schema)
    assert sorted((r.symbol, r.close) for r in clean.collect()) == [("A", 2.0), ("A", 2.5), ("C", 4.0)]
    assert [(r.symbol, r.reason) for r in quarantine.collect()] == [("B", "nonpositive_price")]


def test_interrupted_refreshes_are_not_read_and_compaction_changes_nothing(spark, scratch):
    path = f"{scratch}/t"
    table = lambda data: spark.createDataFrame(data, "symbol string, v int")
    assert curated.read_curated(spark, path, table([("A", 1)]).schema).count() == 0
    curated.refresh_by_symbol(spark, table([("A", 1), ("B", 2), ("007", 7)]), path)
    curated.write_by_symbol(table([("A", 5)]), new_attempt(path))  # stopped before its manifest
    schema = table([("A", 1)]).schema
    assert sorted(map(tuple, curated.read_curated(spark, path, schema).collect())) == [("007", 7), ("A", 1), ("B", 2)]
    left = curated.refresh_by_symbol(spark, table([("C", 3)]), path, covered=table([("A", 0), ("Z", 0)]))
    want = [("007", 7), ("B", 2), ("C", 3)]
    assert sorted(map(tuple, left.collect())) == want
    whole = curated.compact_by_symbol(spark, path, schema)
    assert sorted(map(tuple, whole.collect())) == want and len({f.rsplit("/", 3)[1] for f in whole.inputFiles()}) == 1
    gone = curated.refresh_by_symbol(spark, table([("C", 3)]).limit(0), path, covered=whole)
    assert gone.count() == 0


def test_load_history_equals_a_rebuild_after_each_load(spark):
    rng = random.Random(2)
    data = [bar_row(rng.choice("ABC"), rng.randrange(4), rng.choice([1.0, 2.0, None, 0.0]), rng.randrange(1, 12), rng.choice([0, 5, -1]))
            for _ in range(90)]
    df = spark.createDataFrame(data + data[:5], tables.DAILY_BARS).cache()
    before, want = {}, []
    for day in sorted({r[7].date() for r in data}):
        so_far = df.filter(F.col("loaded_at") < F.lit(dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc)))
        state = bars.latest_deliveries(so_far).collect()
        now = {r[:2]: tuple(r[2:7]) for r in state if r.reason == "valid"}
        both = now.keys() & before.keys()
        want.append((day, sum(r[7].date() == day for r in data + data[:5]), len(now.keys() - before.keys()), sum(now[k] != before[k] for k in both),
                     len(before.keys() - now.keys()), len(now), len({k[0] for k in now}), len(state) - len(now)))
        before = now
    assert sorted(tuple(r) for r in bars.load_history(df).collect()) == want
