"""Price indicators against hand-worked values and a pandas re-computation."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tidemark.operators import bars as bar
from tidemark.operators import indicators as ind
from tidemark.plans import pipeline as pipe


def _bars(spark, closes, volumes=None, symbol="AAA", start=dt.date(2020, 1, 1)):
    volumes = volumes or [1000] * len(closes)
    rows = [(symbol, start + dt.timedelta(days=i), c, c * 1.01, c * 0.99, c, int(v))
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, "symbol string, trade_date date, open double, high double, low double, "
                                       "close double, volume bigint")


def test_ema_recurrence_example(spark):
    df = ind.ema_series(_bars(spark, [10.0, 11.0, 12.0, 11.0, 13.0]), span=3)
    got = [r.ema for r in df.orderBy("trade_date").collect()]
    assert got == pytest.approx([10, 10.5, 11.25, 11.125, 12.0625], abs=1e-12)


def test_ema_span_one_is_identity(spark):
    df = ind.ema_series(_bars(spark, [3.0, 1.0, 4.0]), span=1)
    assert [r.ema for r in df.orderBy("trade_date").collect()] == [3.0, 1.0, 4.0]


def test_ema_long_series_matches_sequential(spark):
    rng = np.random.default_rng(7)
    closes = [float(v) for v in np.round(100 + np.cumsum(rng.normal(0, 1, 5000)), 2)]
    for span in (2, 10, 200):
        got = np.array([r.ema for r in ind.ema_series(_bars(spark, closes), span=span).orderBy("trade_date").collect()])
        want = pd.Series(closes).ewm(span=span, adjust=False).mean().to_numpy()
        assert np.max(np.abs(got - want) / np.abs(want)) < 1e-12


def test_volume_change_division_by_zero(spark):
    df = ind.volume_features(_bars(spark, [10.0, 11.0, 12.0, 13.0], volumes=[0, 0, 5, 0]))
    got = [r.volume_change for r in df.orderBy("trade_date").collect()]
    assert got[:3] == [None, None, None] and got[3] == pytest.approx(-1.0)


def test_rsi_bounds_and_flat_window(spark):
    flat = ind.trend_features(_bars(spark, [10.0] * 30))
    assert all(r.rsi_14 is None for r in flat.collect())
    up = ind.trend_features(_bars(spark, [float(i) for i in range(1, 31)]))
    vals = [r.rsi_14 for r in up.orderBy("trade_date").collect()]
    assert vals[:13] == [None] * 13 and all(v == pytest.approx(100.0) for v in vals[13:])


def test_warm_up_rows_dropped(spark):
    closes = [100.0 + i + (i % 3) for i in range(21)]
    assert ind.price_features(_bars(spark, closes)).count() == 1
    assert ind.price_features(_bars(spark, closes[:20])).count() == 0


def test_features_match_pandas(spark, sf001):
    clean = pipe.clean_bars(spark, sf001)
    got = ind.all_price_features(clean).toPandas().sort_values(["symbol", "trade_date"])
    cb = clean.toPandas().sort_values(["symbol", "trade_date"])
    for sym, g in cb.groupby("symbol"):
        c, v = g.close.reset_index(drop=True), g.volume.astype(float).reset_index(drop=True)
        r = np.log(c / c.shift(1))
        out = got[got.symbol == sym].reset_index(drop=True)
        exp = {
            "log_return": r,
            "return_lag_5": r.shift(5),
            "price_change_20d": c / c.shift(20) - 1,
            "volatility_20d": r.rolling(20).std(),
            "volume_ma_20": v.rolling(20).mean(),
            "sma_10": c.rolling(10).mean(),
            "ema_20": c.ewm(span=20, adjust=False).mean(),
            "macd_signal": (c.ewm(span=12, adjust=False).mean() - c.ewm(span=26, adjust=False).mean())
            .ewm(span=9, adjust=False).mean(),
            "bollinger_upper": c.rolling(20).mean() + 2 * c.rolling(20).std(),
        }
        for name, e in exp.items():
            a = out[name].to_numpy(dtype=float)
            b = e.replace([np.inf, -np.inf], np.nan).to_numpy(dtype=float)
            assert np.array_equal(np.isnan(a), np.isnan(b)), (sym, name)
            m = ~np.isnan(a)
            assert np.allclose(a[m], b[m], rtol=1e-9, atol=1e-9), (sym, name)
        nxt = r.shift(-1)
        tgt = out["target"].to_numpy(dtype=float)
        assert np.isnan(tgt[-1]) and np.array_equal(tgt[:-1], (nxt[:-1] > 0).astype(float).to_numpy())


def test_rsi_in_range_and_past_rows_unchanged_by_future(spark, sf001):
    from pyspark.sql import functions as F
    clean = pipe.clean_bars(spark, sf001)
    feats = ind.all_price_features(clean)
    assert feats.filter((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)).count() == 0
    cut = clean.filter(F.col("trade_date") < F.lit(dt.date(2022, 1, 1)))
    early = ind.all_price_features(cut).drop("target")
    full = feats.filter(F.col("trade_date") < F.lit(dt.date(2022, 1, 1))).drop("target")
    a, b = early.toPandas().sort_values(["symbol", "trade_date"]), full.toPandas().sort_values(["symbol", "trade_date"])
    num = [c for c in a.columns if c not in ("symbol", "trade_date")]
    assert len(a) == len(b)
    assert np.allclose(a[num].to_numpy(float), b[num].to_numpy(float), rtol=1e-12, atol=1e-12, equal_nan=True)


def test_independent_of_order_and_partitions(spark, sf001):
    from tidemark.sources import tables
    raw = tables.read_daily_bars(spark, sf001)
    a = ind.price_features(bar.clean_bars(raw))
    b = ind.price_features(bar.clean_bars(raw.repartition(13).orderBy("loaded_at", ascending=False)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_plan_stays_on_the_jvm(spark, sf001):
    plan = pipe.merged(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
