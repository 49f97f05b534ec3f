"""Global row numbers and running sums without moving a table into one partition.

``row_number()`` over a window without ``partitionBy`` sends every row to one task. Here the
table is range-partitioned by a global sort (Spark samples the keys to balance the ranges) and
stored once with the number of each row's range, since a second sort could draw other borders.
Rows are summed up inside each range, and each range's offset is the total of the ranges before
it: a table with one row per range partition, so its size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import store


def running_total(df: DataFrame, order: list[Column], value: Column | int, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before a row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the sums to be deterministic.
    """
    keys = list(order)
    ranged = store(df.sparkSession, df.withColumn("_value", F.lit(value) if isinstance(value, int) else value).orderBy(
        *keys).withColumn("_pid", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_value").over(earlier), F.lit(0)))
    sizes = ranged.groupBy("_pid").agg(F.sum("_value").alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"))
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).drop(
        "_pid", "_local", "_offset", "_value")


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``."""
    return running_total(df, order, 1, name).withColumn(name, F.col(name) + 1)
