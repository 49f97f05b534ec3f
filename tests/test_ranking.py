"""Distributed global row numbers and top-k lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.functions.ranking import global_row_number
from tidemark.operators import compare as cmp


def test_global_row_number_matches_sort(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 5000)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "id long, v long").repartition(7)
    got = {r.id: r.row_number for r in global_row_number(df, [F.desc("v"), F.col("id")]).collect()}
    order = sorted(range(len(vals)), key=lambda i: (-vals[i], i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}


def test_top_uplift_lists(spark):
    rows = [(f"S{i}", None, 0.5, 0.5 + d, d, 0.6) for i, d in enumerate([0.03, -0.01, 0.03, 0.0, 0.05])]
    comp = spark.createDataFrame(rows, "symbol string, sector string, baseline_acc double, sentiment_acc double, "
                                       "acc_diff double, sentiment_f1 double")
    got = {(r.list, r.position): r.symbol for r in cmp.top_uplift_symbols(comp, k=2).collect()}
    assert got == {("best", 1): "S4", ("best", 2): "S0", ("worst", 1): "S1", ("worst", 2): "S3"}
