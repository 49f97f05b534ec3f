"""Writers and readers for curated tables stored as Parquet partitioned by symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.snapshots import committed_attempt, committed_attempts, list_children, new_attempt


def write_by_symbol(df: DataFrame, path: str, key: str = "symbol") -> None:
    """Write ``df`` partitioned by ``key`` into a new folder (an existing one is an error).

    Every symbol present gets its own partition folder; jobs write each table into a folder of
    their own run, so refreshing a curated table never deletes an earlier one. Rows are dealt by
    ``key`` first, so a symbol has few files: as many as its size asks for.
    """
    df.hint("rebalance", key).write.mode("errorifexists").partitionBy(key).parquet(path)


def read_by_symbol(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a symbol-partitioned table back with its declared schema and column order.

    The schema types the partition column too, so a ticker such as ``"007"`` stays a string.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _committed_manifest(spark: SparkSession, path: str) -> str | None:
    return next(reversed(committed_attempts(spark, f"{path}/manifest")), None)


def _live_symbols(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """Which load holds the rows of each symbol, or None for a table that was never refreshed."""
    manifest = _committed_manifest(spark, path)
    return spark.read.schema(f"`{key}` string, attempt string").parquet(manifest) if manifest else None


def read_curated(spark: SparkSession, path: str, schema: T.StructType, key: str = "symbol") -> DataFrame:
    """The current rows of a table kept by ``refresh_by_symbol``.

    Of each symbol only the load named in the manifest is opened; a table without any load is empty.
    """
    live = _live_symbols(spark, path, key)
    if live is None:
        first = committed_attempt(spark, path)
        return read_by_symbol(spark, first, schema) if first else spark.createDataFrame([], schema)
    symbols = {r["attempt"]: r["count"] for r in live.groupBy("attempt").count().collect()}
    if not symbols:
        return spark.createDataFrame([], schema)
    loads = [f"{path}/attempt={load}" for load in sorted(symbols)]
    if len(loads) == 1 and symbols.popitem()[1] == sum(n.startswith(f"{key}=") for n in list_children(spark, loads[0])):
        return read_by_symbol(spark, loads[0], schema)
    every = spark.read.schema(T.StructType([*schema.fields, T.StructField("attempt", T.StringType())])).option(
        "basePath", path).parquet(*loads)
    return every.join(live, [key, "attempt"]).select(*schema.fieldNames())


def refresh_by_symbol(spark: SparkSession, df: DataFrame, path: str, key: str = "symbol",
                      covered: DataFrame | None = None) -> DataFrame:
    """Replace symbols in the table at ``path`` by their rows in ``df`` and return the whole table.

    All symbols of ``df`` are replaced, and those of ``covered`` too: a symbol that is in ``covered``
    but not in ``df`` leaves the table. Each refresh writes a new load and then a manifest, a small table
    that names the load of every symbol. The committed manifest is what makes a refresh count, so an
    interrupted one is never read. The first load needs no manifest. Nothing is deleted.
    """
    load = new_attempt(path)
    first = committed_attempt(spark, path)
    write_by_symbol(df, load, key)
    if first is None:
        return read_by_symbol(spark, load, df.schema)

    def symbols(folder: str) -> DataFrame:
        return read_by_symbol(spark, folder, df.schema).select(key).distinct().withColumn(
            "attempt", F.lit(folder.rsplit("/attempt=", 1)[1]))

    before, now = _live_symbols(spark, path, key), symbols(load)
    replaced = now.select(key) if covered is None else now.select(key).unionByName(covered.select(key).distinct())
    kept = (symbols(first) if before is None else before).join(replaced, key, "left_anti")
    kept.unionByName(now).write.mode("errorifexists").parquet(new_attempt(f"{path}/manifest"))
    return read_curated(spark, path, df.schema, key)


def compact_by_symbol(spark: SparkSession, path: str, schema: T.StructType, key: str = "symbol") -> DataFrame:
    """Bring all current rows of a table together in one new load, after many small refreshes."""
    return refresh_by_symbol(spark, read_curated(spark, path, schema, key), path, key)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet into a new folder (an existing one is an error)."""
    df.write.mode("errorifexists").parquet(path)


def write_clustered(df: DataFrame, path: str, key: str = "symbol") -> None:
    """Write ``df`` into a new folder with the rows of each ``key`` side by side.

    Files follow the size of the table, not the number of keys as in ``write_by_symbol``, so tens of
    thousands of keys cost no folder each; readers of one key skip the rest by Parquet's statistics.
    """
    write_table(df.hint("rebalance", key).sortWithinPartitions(key), path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """A small report as CSV with one header line (one file: reports have one row per symbol)."""
    (df.coalesce(1).write.mode("errorifexists")
       .option("header", True).option("quoteAll", False).option("escape", '"')
       .csv(path))
