"""The learned news classifier, and repairs of stored price features."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from tidemark.operators import text_classifier
from tidemark.plans import incremental, jobs
from tidemark.sources import tables


def test_classifier_beats_the_commonest_label_and_is_stored(spark, sf001, scratch):
    got = jobs.train_news_classifier(spark, sf001, f"{scratch}/out")
    usual = got.groupBy("label").count().agg(F.max("count")).first()[0]
    right, rows, low, high = got.agg(F.count_if(F.col("pred") == F.col("label")), F.count("*"), F.min("confidence"), F.max("confidence")).first()
    assert right >= usual + 0.1 * rows and 1 / 3 <= low <= high <= 1
    again = jobs.label_news_articles(spark, sf001, f"{scratch}/out/model")
    both = got.join(again.withColumnRenamed("label", "again"), "article_id")
    assert both.count() == rows and both.filter("pred <> again").count() == 0 and again.count() > 4 * rows


def test_a_deciding_word_is_found_among_random_ones(spark):
    # invented articles: twenty random words and one that decides the label
    rng = random.Random(3)
    signs = {"soars": "positive", "sinks": "negative", "holds": "neutral"}
    day = dt.datetime(2020, 1, 1)

    def article(i):
        sign = rng.choice(list(signs))
        words = [f"word{rng.randrange(500)}" for _ in range(20)] + [sign]
        rng.shuffle(words)
        return i, day + dt.timedelta(minutes=i % 3000), " ".join(words), signs[sign]

    df = spark.createDataFrame([article(i) for i in range(4000)], "article_id long, published_at timestamp_ntz, full_text string, label string")
    earlier, later = text_classifier.split_by_time(df)
    assert (earlier.count(), later.count()) == (3200, 800)
    assert earlier.agg(F.max(F.struct("published_at", "article_id"))).first() < later.agg(F.min(F.struct("published_at", "article_id"))).first()
    judged = text_classifier.classify(later, text_classifier.train(earlier))
    assert judged.filter("pred = label").count() >= 0.95 * 800
    one = text_classifier.train(df.filter("label = 'neutral'").limit(5))
    odd = spark.createDataFrame([(1, None), (2, "")], "article_id long, full_text string")
    assert [(r.pred, r.confidence) for r in text_classifier.classify(odd, one).collect()] == [("neutral", 1.0)] * 2


def test_repaired_features_equal_a_rebuild(spark, sf0001, scratch):
    raw = tables.read_daily_bars(spark, sf0001)
    symbols = [r[0] for r in raw.groupBy("symbol").count().sort(F.desc("count")).limit(3).collect()]
    base = raw.filter(F.col("symbol").isin(symbols))
    one = base.filter(F.col("symbol") == symbols[0])
    day = one.agg(F.percentile_approx(F.unix_date("trade_date"), 0.5)).first()[0]
    landed = F.lit(dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    hit = one.filter(F.unix_date("trade_date").between(day, day + 6)).withColumn("loaded_at", landed)
    corrected = hit.withColumn("close", F.when(F.unix_date("trade_date") % 2 == 0, F.col("close") * 1.1))  # some turn invalid
    first = one.orderBy("trade_date").limit(1).withColumns({"trade_date": F.date_sub("trade_date", 3), "loaded_at": landed})
    base.unionByName(corrected).unionByName(first).unionByName(hit.limit(0)).write.parquet(f"{scratch}/daily_bars.parquet")
    cutoff = dt.datetime(2024, 1, 25, tzinfo=dt.timezone.utc)
    out = f"{scratch}/out"
    want = spark_rows(jobs.price_features(spark, scratch))
    repaired = incremental.repair_price_features(spark, scratch, cutoff, out)
    assert spark_rows(repaired) == want
    assert spark_rows(incremental.repair_price_features(spark, scratch, cutoff, out)) == want
    loads = {f.rsplit("attempt=", 1)[1].split("/")[0] for f in repaired.inputFiles() if "/symbol=" in f}
    assert len(loads) == 2  # untouched symbols still come from the first load
