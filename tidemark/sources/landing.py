"""Readers for landed per-symbol files: price CSV with three header lines and keyed files.

Landed price files hold one ticker each: a first header line of field names
(``Price,Close,High,Low,Open,Volume``), a second line naming the ticker in every column
(``Ticker,AAA.NS,...``) and a third line ``Date,,,,,``, then one row per trading day whose
first column is the date. Columns are picked by name from the first header line, and every
file's header is checked against it (``enforceSchema`` off), so a file with another column
order fails loudly instead of shifting values between columns. Rows whose first column is not
a date (the extra header lines) are dropped. Keyed files carry their ticker in the file name (``AAA_news.csv``).

All files are read in one distributed scan; the ticker comes from each row's file name via
the hidden ``_metadata`` column, never from a driver-side loop over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.csv_export import read_symbol_csv

EXCHANGE_SUFFIX = r"\.[A-Z]{1,3}$"   # exchange suffix of a landed ticker, such as ".NS"
PRICE_FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def _file_name() -> F.Column:
    return F.col("_metadata.file_name")


def _price_texts(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """The lines of all price files under ``path`` as text columns, named by the first header line of one file.

    Only that file is opened for the names; each file's own header is checked against them when it is read.
    """
    lines = spark.read.option("pathGlobFilter", f"*{suffix}").text(path)
    first = lines.filter(F.trim("value") != "").first()
    if first is None:
        raise ValueError(f"no price files *{suffix} with a header line in {path}")
    header = spark.read.option("header", True).csv(spark.sparkContext.parallelize([first.value], 1))
    return (spark.read.schema(header.schema).option("header", True).option("pathGlobFilter", f"*{suffix}")
            .option("enforceSchema", False).csv(path))


def read_price_csv(spark: SparkSession, path: str, suffix: str = "_daily_data.csv") -> DataFrame:
    """Daily bars from landed price CSV files under ``path`` (files ``{TICKER}{suffix}``).

    Returns ``symbol, trade_date, open, high, low, close, volume``; the symbol is the file's
    ticker without an exchange suffix. Values that do not parse become NULL (and are then
    rejected by bar validation) instead of failing the whole file.
    """
    raw = _price_texts(spark, path, suffix)
    first = raw.columns[0]
    missing = [k for k in PRICE_FIELDS if k not in raw.columns]
    if missing:
        raise ValueError(f"price files lack the columns {missing}")
    day = F.try_to_timestamp(F.col(first), F.lit("yyyy-MM-dd")).cast("date")
    ticker = F.regexp_extract(_file_name(), f"^(.*){suffix.replace('.', '[.]')}$", 1)
    df = raw.select(
        F.regexp_replace(ticker, EXCHANGE_SUFFIX, "").alias("symbol"),
        day.alias("trade_date"),
        *[F.col(k).try_cast("double").alias(v) for k, v in PRICE_FIELDS.items() if v != "volume"],
        F.floor(F.col("Volume").try_cast("double")).cast("long").alias("volume"),
    )
    return df.filter(F.col("trade_date").isNotNull())


def read_keyed_csv(spark: SparkSession, path: str, suffix: str, schema: T.StructType) -> DataFrame:
    """Flat CSV files ``{TICKER}{suffix}`` with one header line, read with ``schema``.

    Text may hold quotes and newlines. A ``symbol`` column taken from the file name is added
    first unless the schema already has one.
    """
    df = (spark.read.schema(schema).option("header", True).option("multiLine", True)
          .option("escape", '"').option("pathGlobFilter", f"*{suffix}")
          .csv(path))
    if "symbol" in schema.fieldNames():
        return df
    ticker = F.regexp_extract(_file_name(), f"^(.*){suffix.replace('.', '[.]')}$", 1)
    return df.select(F.regexp_replace(ticker, EXCHANGE_SUFFIX, "").alias("symbol"), *schema.fieldNames())


def read_keyed_parquet(spark: SparkSession, path: str, pattern: str, schema: T.StructType) -> DataFrame:
    """Per-symbol Parquet files under ``path`` whose path matches ``pattern``, read with ``schema``.

    ``pattern`` is a regular expression over the file path with one group, the ticker: for
    ``news/AAA.parquet.gz`` use ``r"/news/([^/]+)\\.parquet\\.gz$"``, for candles laid out as
    ``candles/AAA/EQ.parquet.gz`` use ``r"/candles/([^/]+)/EQ\\.parquet\\.gz$"``. Files that do
    not match are skipped; the scan stays one distributed read.
    """
    df = (spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
          .withColumn("_ticker", F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)))
    df = df.filter(F.col("_ticker") != "")
    return df.select(F.regexp_replace("_ticker", EXCHANGE_SUFFIX, "").alias("symbol"),
                     *[c for c in schema.fieldNames() if c != "symbol"])


def _file_symbol(suffix: str) -> F.Column:
    """The file's name without ``suffix``, exactly as written."""
    return F.substring(_file_name(), F.lit(1), F.length(_file_name()) - len(suffix))


def _reason(text: F.Column, value: F.Column) -> F.Column:
    return F.when(F.coalesce(F.trim(text), F.lit("")) == "", "missing date").when(value.isNull(), "unreadable date")


def _number(text: F.Column, kind: str) -> F.Column:
    """A typed number, or NULL where the text is missing, unreadable or NaN."""
    value = text.try_cast("double") if kind == "double" else text.try_cast(kind)
    return F.when(~F.isnan(value), value) if kind == "double" else value


def landed_prices(spark: SparkSession, path: str, suffix: str = "_daily_data.csv") -> DataFrame:
    """Every delivered row of the price files under ``path``, with what is wrong with its date.

    Returns ``symbol`` (from the file name), typed values, ``file``, ``date_text`` and ``reason``, which is
    NULL for rows with a readable date. Only the extra header lines are left out.
    """
    raw = _price_texts(spark, path, suffix)
    text = F.col(raw.columns[0])
    day = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    rows = raw.filter(~F.coalesce(text.isin("Ticker", "Date"), F.lit(False)))
    return rows.select(
        _file_symbol(suffix).alias("symbol"), day.alias("trade_date"),
        *(_number(F.col(k), "bigint" if v == "volume" else "double").alias(v) for k, v in PRICE_FIELDS.items()),
        _file_name().alias("file"), text.alias("date_text"), _reason(text, day).alias("reason"))


def landed_news(spark: SparkSession, path: str, schema: T.StructType, date_col: str = "published_at",
                suffix: str = "_news.csv") -> DataFrame:
    """Every delivered row of the news files under ``path``, with what is wrong with its date.

    Text keeps quotes, commas and line breaks, and empty text stays apart from NULL. The columns are those
    of ``schema``, ``file``, ``date_text`` and ``reason``; ``symbol`` comes from the file name.
    """
    texts = T.StructType([T.StructField(c, T.StringType()) for c in schema.fieldNames()])
    rows = read_symbol_csv(spark, path, texts, f"*{suffix}", [_file_symbol(suffix).alias("_symbol"), _file_name().alias("file")])
    day = F.col(date_col).try_cast(schema[date_col].dataType)

    def typed(f: T.StructField) -> F.Column:
        if f.name == "symbol":
            return F.col("_symbol").alias("symbol")
        value = F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)
        return value.alias(f.name)

    return rows.select(*map(typed, schema.fields), "file", F.col(date_col).alias("date_text"), _reason(F.col(date_col), day).alias("reason"))


def reconcile_files(rows: DataFrame, feed: str) -> DataFrame:
    """Delivered, accepted and rejected rows of each file."""
    bad = F.count_if(F.col("reason").isNotNull())
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), bad.alias("rejected")).select(
        F.lit(feed).alias("feed"), "symbol", "rows", (F.col("rows") - F.col("rejected")).alias("accepted"), "rejected")
