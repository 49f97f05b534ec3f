"""Article curation, sentiment roll-ups and the merge, on small built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import spark_rows
from tidemark.operators import articles as art
from tidemark.operators import sentiment as sen

NEWS = ("article_id bigint, symbol string, published_at timestamp_ntz, title string, description string, "
        "source string, url string, ingested_at timestamp")
SCORES = "article_id bigint, model string, label string, confidence double, scored_at timestamp"
T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _news(spark, rows):
    return spark.createDataFrame(rows, NEWS)


def test_latest_delivery_and_validation(spark):
    # made-up feed rows for the test: a redelivery, a blank text with tabs, and bad times
    rows = [
        (1, "AAA", dt.datetime(2023, 3, 3, 9, 0), "Old", None, "s", "u1", T0),
        (1, "AAA", dt.datetime(2023, 3, 3, 9, 0), "New", "d", "s", "u1", T0 + dt.timedelta(days=1)),
        (2, "AAA", dt.datetime(2023, 3, 4, 23, 59), "\t  ", None, "s", "u2", T0),
        (3, "AAA", None, "x", None, "s", "u3", T0),
        (4, "AAA", dt.datetime(1970, 1, 1), "x", None, "s", "u4", T0),
    ]
    clean = {r.article_id: r for r in art.clean_articles(_news(spark, rows)).collect()}
    assert set(clean) == {1, 2}
    assert clean[1].title == "New" and clean[1].full_text == "New d" and clean[1].deliveries == 2
    assert clean[2].is_blank and clean[2].day == dt.date(2023, 3, 4)
    q = {r.article_id: r.reason for r in art.quarantined_articles(_news(spark, rows)).collect()}
    assert q == {3: "missing_published_at", 4: "out_of_range_published_at"}


def test_failed_latest_score_leaves_article_unscored(spark):
    rows = [(1, "AAA", dt.datetime(2023, 3, 3, 9), "t", "d", "s", "u", T0),
            (2, "AAA", dt.datetime(2023, 3, 3, 9), "t", "d", "s", "u", T0)]
    scores = spark.createDataFrame([
        (1, "m1", "positive", 0.9, T0),
        (1, "m2", None, None, T0 + dt.timedelta(days=1)),
        (2, "m1", "Positive", 0.8, T0),
    ], SCORES)
    got = {r.article_id: r for r in art.scored_news(art.clean_articles(_news(spark, rows)), scores).collect()}
    assert got[1].polarity is None and got[1].label is None
    assert got[2].polarity == 0.0  # labels compare case-sensitively


def test_news_features_worked_example(spark):
    # Friday: positive 0.9 and neutral 0.7; Monday: negative 0.6
    fri, mon = dt.datetime(2023, 3, 3, 10), dt.datetime(2023, 3, 6, 10)
    rows = [(1, "AAA", fri, "a", None, "s", "u", T0), (2, "AAA", fri, "b", None, "s", "u", T0),
            (3, "AAA", mon, "c", None, "s", "u", T0)]
    scores = spark.createDataFrame([(1, "m", "positive", 0.9, T0), (2, "m", "neutral", 0.7, T0),
                                    (3, "m", "negative", 0.6, T0)], SCORES)
    clean = art.clean_articles(_news(spark, rows))
    feats = sen.news_features(sen.daily_sentiment(art.scored_news(clean, scores)), clean)
    got = feats.orderBy("day").collect()
    assert [r.avg_polarity for r in got] == pytest.approx([0.45, 0, 0, -0.6])
    assert [r.sentiment_change for r in got] == pytest.approx([0, -0.45, 0, -0.6])
    assert [r.momentum_3d for r in got] == pytest.approx([0, 0, 0.15, -0.2])
    assert [r.news_article_count for r in got] == [2, 0, 0, 1]


def test_merge_keeps_every_trading_day(spark, sf001):
    from tidemark.plans import pipeline as pipe
    prices = pipe.price_features(spark, sf001)
    merged = pipe.merged(spark, sf001)
    assert merged.count() == prices.count()
    assert merged.filter("news_article_count is null or avg_polarity is null").count() == 0


def test_sentiment_direction_link(spark):
    import datetime as dt
    from tidemark.operators.profile import sentiment_direction_link
    rows = [("AAA", dt.date(2023, 1, 2) + dt.timedelta(days=i), p, t, n)
            for i, (p, t, n) in enumerate([(0.5, 1, 2), (-0.4, 0, 1), (0.2, 1, 1), (0.0, 0, 0), (-0.1, None, 3)])]
    m = spark.createDataFrame(rows, "symbol string, trade_date date, avg_polarity double, target int, "
                                    "news_article_count bigint")
    r = sentiment_direction_link(m).first()
    assert r.days == 3 and r.up_share_after_positive == 1.0 and r.up_share_after_negative == 0.0
    import numpy as np
    assert r.r_polarity_target == pytest.approx(np.corrcoef([0.5, -0.4, 0.2], [1.0, 0.0, 1.0])[0, 1])


def test_one_pass_daily_news_equals_two_step(spark, sf001):
    from tidemark.plans import pipeline as pipe
    from tidemark.sources import tables
    clean = pipe.clean_articles(spark, sf001)
    scores = tables.read_article_scores(spark, sf001)
    two_step = sen.news_features(sen.daily_sentiment(art.scored_news(clean, scores)), clean)
    one_pass = sen.news_features_from_daily(sen.daily_news(clean, scores))
    assert two_step.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(two_step).count() == 0


def test_empty_days_are_filled_without_a_join(spark, capsys):
    # an exploded calendar looks small to the planner, which would broadcast it however many symbols there are
    day = lambda n: dt.date(2021, 3, n)
    scored = spark.createDataFrame([("A", day(1), 0.5, 0.5), ("A", day(4), -0.9, 0.9), ("B", day(2), 0.0, 0.7)],
                                   "symbol string, day date, polarity double, confidence double")
    daily = sen.daily_sentiment(scored)
    daily.explain()
    assert "Join" not in capsys.readouterr().out
    assert spark_rows(daily) == [("A", day(1), 0.5, 0.5, 1), ("A", day(2), 0.0, 0.0, 0), ("A", day(3), 0.0, 0.0, 0),
                                 ("A", day(4), -0.9, 0.9, 1), ("B", day(2), 0.0, 0.7, 1)]


def test_calendar_of_daily_news_is_not_joined(spark, capsys):
    # invented articles: blank and unscored ones count, but only scored days bound the calendar
    day = lambda n: dt.date(2021, 3, n)
    news = spark.createDataFrame([(1, "A", day(1), False), (2, "A", day(2), False), (3, "A", day(3), True), (4, "A", day(5), False),
                                  (5, "A", day(6), False)], "article_id long, symbol string, day date, is_blank boolean")
    at = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)
    scores = spark.createDataFrame([(2, "m", "positive", 0.5, at), (4, "m", "negative", 0.9, at)],
                                   "article_id long, model string, label string, confidence double, scored_at timestamp")
    daily = sen.daily_news(news, scores)
    daily.explain()
    assert sum("Join" in line for line in capsys.readouterr().out.splitlines()) == 1   # articles with their scores
    assert spark_rows(daily) == [("A", day(2), 0.5, 0.5, 1, 1), ("A", day(3), 0.0, 0.0, 0, 1), ("A", day(4), 0.0, 0.0, 0, 0),
                                 ("A", day(5), -0.9, 0.9, 1, 1)]
