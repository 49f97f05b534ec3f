"""The forecast of the next trading day, on a made-up market whose pattern is known."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from tidemark.plans import jobs
from tidemark.sources import tables


def test_forecast_continues_an_alternating_price(spark, scratch):
    day, loaded = dt.date(2019, 1, 1), dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for symbol, n in {"UPNEXT": 1000, "DOWNNEXT": 1001, "NEW": 20}.items():
        close = 100.0
        for i in range(n):
            rows.append((symbol, day + dt.timedelta(i), close, close, close, close, 500, loaded))
            close *= 1.01 if i % 2 else 0.99
    spark.createDataFrame(rows, tables.DAILY_BARS).write.parquet(os.path.join(scratch, "daily_bars.parquet"))
    for name in ("news_articles", "article_scores"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    got = {(r.variant, r.symbol): r for r in jobs.next_day_forecast(spark, scratch).collect()}
    assert {k: r.pred for k, r in got.items()} == {
        (v, s): p for v in ("baseline", "sentiment") for s, p in (("UPNEXT", 1), ("DOWNNEXT", 0))}
    assert all(r.error is None and r.as_of == day + dt.timedelta(999 + (s == "DOWNNEXT")) for (_, s), r in got.items())
