"""Feature drift from stored sketches against quantiles counted on the rows themselves."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tidemark.operators import drift

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def within_bounds(values, q, given) -> bool:
    """Whether ``given`` occurs among the values at rank ``q``, within one percent of them or one value."""
    slack = max(0.01 * len(values), 1)
    return given in values and (values < given).sum() < q * len(values) + slack and (values <= given).sum() >= q * len(values) - slack


@pytest.fixture(scope="module")
def rows():
    """Three years of two symbols with one month missing; ``a`` moves up in the last month, ``b`` never changes."""
    rng = np.random.default_rng(3)
    days = [d for d in pd.date_range("2020-01-01", "2022-12-31") if (d.year, d.month) != (2021, 5)]
    table = pd.DataFrame({"symbol": np.repeat(["X", "Y"], len(days) * 20), "trade_date": np.tile(np.repeat(days, 20), 2)})
    table["a"] = rng.standard_normal(len(table)) + 5 * (table["trade_date"] >= "2022-12-01")
    table["b"] = 1.0
    return table.assign(trade_date=table["trade_date"].dt.date)


@pytest.fixture(scope="module")
def sketches(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("drift") / "summaries")
    drift.monthly_sketches(spark.createDataFrame(rows), ["a", "b"]).write.parquet(path)
    return spark.read.parquet(path)


def test_months_against_the_year_before(rows, sketches):
    got = {(r.month, r.feature): r for r in drift.feature_drift(sketches, ["a", "b"]).collect()}
    month = pd.to_datetime(rows["trade_date"]).dt.to_period("M")
    present = sorted(set(month))
    assert set(got) == {(m.to_timestamp().date(), f) for m in present[1:] for f in "ab"}
    for m in present[1:]:
        r = got[m.to_timestamp().date(), "a"]
        now, before = rows["a"][month == m].to_numpy(), rows["a"][(month < m) & (month >= m - 12)].to_numpy()
        assert (r.n, r.n_before) == (len(now), len(before))
        assert all(within_bounds(now, q, r[p]) and within_bounds(before, q, r[f"{p}_before"]) for p, q in QUARTILES.items())
        assert r["shift"] == pytest.approx((r.p50 - r.p50_before) / (r.p75_before - r.p25_before))
        assert (r["shift"] > 2) == (m == present[-1])
        assert got[m.to_timestamp().date(), "b"]["shift"] is None


def test_any_range_of_months_per_symbol(rows, sketches):
    first, last = dt.date(2020, 11, 1), dt.date(2021, 2, 1)
    got = drift.range_quartiles(sketches, ["a"], first, last, "symbol").collect()
    assert {r.symbol for r in got} == {"X", "Y"}
    for r in got:
        own = rows[(rows["symbol"] == r.symbol) & (rows["trade_date"] >= first) & (rows["trade_date"] < dt.date(2021, 3, 1))]["a"]
        assert r.n == len(own) and all(within_bounds(own.to_numpy(), q, r[p]) for p, q in QUARTILES.items())
