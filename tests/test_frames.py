"""Table-shaping operators."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import frames


def test_coerce_and_fill(spark):
    df = spark.createDataFrame([("AAA", "2023-03-03", "1.5", "x"), ("BBB", "bad", "NaN", "2")],
                               "symbol string, date string, a string, b string")
    got = {r.symbol: r for r in frames.coerce_types(df, date_cols=["date"]).collect()}
    assert got["AAA"].date == dt.datetime(2023, 3, 3) and got["AAA"].a == 1.5 and got["AAA"].b is None
    assert got["BBB"].date is None and got["BBB"].a is None and got["BBB"].b == 2.0
    filled = frames.fill_defaults(frames.coerce_types(df, date_cols=["date"]), ["b"]).collect()
    assert sorted(r.b for r in filled) == [0.0, 2.0]


def test_normalize_assemble_preview(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 1), (2, 4.0, None, 0)], "id int, x double, y double, target int")
    df = frames.normalize_columns(df, {"x": "f1", "y": "f2"}, keep=["id", "f1", "f2", "target"])
    assert frames.drop_incomplete(df, ["f1", "f2"]).count() == 1
    a = frames.assemble_features(df, ["f1", "f2"]).orderBy("id").first()
    assert a.features == [2.0, 3.0] and a.target == 1
    assert [r.id for r in frames.preview(df, ["id"], 1).collect()] == [1]
