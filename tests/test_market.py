"""Candles, price moves after news and the forecast portfolio on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import market

UTC = dt.timezone.utc
LOADED = dt.datetime(2023, 7, 1, tzinfo=UTC)
CANDLE = "symbol string, candle_start timestamp_ntz, open double, high double, low double, close double, volume long, loaded_at timestamp"
FORECAST = "forecast_id long, variant string, symbol string, target_date date, prob_up double, actual int, scored_at timestamp"


def candle(day, hour, minute, price, volume=10, loaded=LOADED, symbol="AAA"):
    return (symbol, dt.datetime(2023, 6, day, hour, minute), price, price, price, price, volume, loaded)


def test_reaction_spans_nights_and_weekends(spark):
    friday, monday = 2, 5
    rows = [candle(friday, 9, 15, 100.0), candle(friday, 9, 45, 101.0), candle(friday, 15, 15, 104.0),
            candle(monday, 9, 15, 110.0), candle(monday, 10, 15, float("nan"), loaded=LOADED + dt.timedelta(1)),
            candle(monday, 10, 15, 999.0), candle(monday, 10, 45, 121.0)]
    at = {1: (friday, 9, 15), 2: (friday, 14, 59), 3: (friday, 23, 30), 4: (4, 12, 0), 5: (monday, 9, 15),
          6: (friday, 9, 14), 7: (monday, 10, 0)}
    news = [(i, "AAA", dt.datetime(2023, 6, *t), "positive", 0.5) for i, t in at.items()]
    news.append((8, "AAA", dt.datetime(2023, 6, friday, 9, 15), None, None))
    scored = spark.createDataFrame(news, "article_id long, symbol string, published_at timestamp_ntz, label string, polarity double")
    out = market.news_price_reaction(scored, spark.createDataFrame(rows * 2, CANDLE))
    got = {r.article_id: (r.price_before, r.price_after) for r in out.collect()}
    # 6 comes before the first price and 7 has none an hour later; the dirty candle hides its older delivery
    assert got == {1: (100.0, 104.0), 2: (101.0, 110.0), 3: (104.0, 110.0), 4: (104.0, 110.0), 5: (110.0, 121.0)}


def test_lost_candle_shows_in_volume(spark):
    rows = [candle(1, 9, 15, 100.0), candle(1, 9, 45, 102.0), candle(2, 9, 15, 100.0), candle(6, 9, 15, 50.0)]
    bars = spark.createDataFrame(
        [("AAA", dt.date(2023, 6, d), *v) for d, v in {
            1: (100.0, 102.0, 100.0, 102.0, 20), 2: (100.0, 100.0, 100.0, 100.0, 20), 5: (1.0, 1.0, 1.0, 1.0, 1),
            7: (1.0, 1.0, 1.0, 1.0, 1)}.items()],
        "symbol string, trade_date date, open double, high double, low double, close double, volume long")
    out = market.candle_bar_reconciliation(market.clean_candles(spark.createDataFrame(rows * 2, CANDLE)), bars)
    got = {r.trade_date.day: (r.candles, r.differs, r.status) for r in out.collect()}
    assert got == {1: (2, [], "match"), 2: (1, ["volume"], "mismatch"), 5: (0, [], "no_candles"), 6: (1, [], "no_bar")}


def test_portfolio_value_and_drawdown(spark):
    day = [dt.date(2023, 6, d) for d in (1, 2, 5)]
    bars = spark.createDataFrame([(s, d, c) for s, closes in {"A": (10.0, 11.0, 5.5), "B": (10.0, 9.0, 9.0)}.items()
                                  for d, c in zip(day, closes)], "symbol string, trade_date date, close double")
    early, late = dt.datetime(2023, 6, 1, tzinfo=UTC), dt.datetime(2023, 6, 2, 0, 0, tzinfo=UTC)
    rows = [(1, "x", "A", day[0], 0.9, 1, early), (2, "x", "A", day[0], 0.1, 1, late), (3, "x", "B", day[0], 0.5, 0, early),
            (4, "x", "A", day[1], 0.6, 0, late), (5, "x", "B", day[1], None, 0, late), (6, "x", "A", day[2], 0.9, 1, late)]
    got = market.backtest_forecasts(spark.createDataFrame(rows * 2, FORECAST), bars).orderBy("target_date").collect()
    assert [(r.symbols, r.positions) for r in got] == [(2, 1), (1, 1)]
    assert [r.strategy_value for r in got] == pytest.approx([1.1, 0.55])
    assert [r.market_value for r in got] == pytest.approx([1.0, 0.5])
    assert [r.drawdown for r in got] == pytest.approx([0.0, -0.5])
