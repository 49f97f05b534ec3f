"""Landed per-symbol files: three-line-header price CSV and keyed news CSV."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import types as T

from tidemark.sources.landing import landed_prices, read_keyed_csv, read_keyed_parquet, read_price_csv


def test_price_csv_with_three_header_lines(spark, scratch):
    os.makedirs(f"{scratch}/prices")
    with open(f"{scratch}/prices/AAA.NS_daily_data.csv", "w") as f:
        f.write("Price,Close,High,Low,Open,Volume\nTicker,AAA.NS,AAA.NS,AAA.NS,AAA.NS,AAA.NS\nDate,,,,,\n"
                "2018-01-01,101.5,102.0,99.0,100.0,12000\n2018-01-02,102.5,103.0,100.0,101.0,13000\n")
    with open(f"{scratch}/prices/BBB_daily_data.csv", "w") as f:
        f.write("Price,Close,High,Low,Open,Volume\nTicker,BBB,BBB,BBB,BBB,BBB\nDate,,,,,\n"
                "2018-01-01,10.5,11.0,9.5,10.0,500\n")
    got = {(r.symbol, r.trade_date): r for r in read_price_csv(spark, f"{scratch}/prices").collect()}
    assert set(got) == {("AAA", dt.date(2018, 1, 1)), ("AAA", dt.date(2018, 1, 2)), ("BBB", dt.date(2018, 1, 1))}
    b = got[("BBB", dt.date(2018, 1, 1))]
    assert (b.open, b.high, b.low, b.close, b.volume) == (10.0, 11.0, 9.5, 10.5, 500)


def test_price_csv_with_another_column_order_fails(spark, scratch):
    os.makedirs(f"{scratch}/mixed")
    for name, header, row in (("AAA", "Price,Close,High,Low,Open,Volume", "2018-01-01,101.5,102.0,99.0,100.0,12000"),
                              ("BBB", "Price,Open,Volume,Close,High,Low", "2018-01-01,10.0,500,10.5,11.0,9.5")):
        with open(f"{scratch}/mixed/{name}_daily_data.csv", "w") as f:
            f.write(f"{header}\nTicker,{name},{name},{name},{name},{name}\nDate,,,,,\n{row}\n")
    with pytest.raises(Exception):
        read_price_csv(spark, f"{scratch}/mixed").collect()


@pytest.mark.parametrize("read", [read_price_csv, landed_prices])
def test_column_names_of_many_price_files_need_one_file(spark, scratch, read):
    os.makedirs(f"{scratch}/many")
    for i in range(40):
        with open(f"{scratch}/many/S{i}_daily_data.csv", "w") as f:
            f.write(f"\nPrice,Close,High,Low,Open,Volume\nTicker,S{i},S{i},S{i},S{i},S{i}\nDate,,,,,\n2018-01-01,{i}.5,{i}.5,{i}.5,{i}.5,{i}\n")
    context = spark.sparkContext
    context.setJobGroup(scratch, "naming the columns")
    try:
        bars = read(spark, f"{scratch}/many")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert sum(tracker.getStageInfo(s).numTasks for s in stages) < 10
    assert {(r.symbol, r.close, r.volume) for r in bars.collect()} == {(f"S{i}", i + 0.5, i) for i in range(40)}


def test_keyed_news_csv(spark, scratch):
    os.makedirs(f"{scratch}/news")
    # made-up headlines for the test, one with a quote, a comma and a line break
    with open(f"{scratch}/news/AAA_news.csv", "w") as f:
        f.write('date,title,description\n2023-03-03 10:00:00,"Profit ""beats"", again","line one\nline two"\n')
    with open(f"{scratch}/news/BBB_news.csv", "w") as f:
        f.write("date,title,description\n2023-03-04 11:00:00,Plain,\n")
    schema = T.StructType([T.StructField("date", T.TimestampNTZType()), T.StructField("title", T.StringType()),
                           T.StructField("description", T.StringType())])
    got = {r.symbol: r for r in read_keyed_csv(spark, f"{scratch}/news", "_news.csv", schema).collect()}
    assert got["AAA"].title == 'Profit "beats", again' and got["AAA"].description == "line one\nline two"
    assert got["BBB"].description is None and got["BBB"].date == dt.datetime(2023, 3, 4, 11)


def test_keyed_parquet_takes_ticker_from_path(spark, scratch):
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("close", T.DoubleType())])
    for sym, px in (("AAA", 1.0), ("BBB.NS", 2.0)):
        spark.createDataFrame([(dt.datetime(2023, 3, 3, 9, 15), px)], schema).coalesce(1).write.parquet(
            f"{scratch}/candles/{sym}")
    got = read_keyed_parquet(spark, f"{scratch}/candles", r"/candles/([^/]+)/part-[^/]*\.parquet$", schema)
    assert {(r.symbol, r.close) for r in got.collect()} == {("AAA", 1.0), ("BBB", 2.0)}
