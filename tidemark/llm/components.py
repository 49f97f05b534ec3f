"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import store


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest one.

    ``links`` holds (a, b) with a < b. The large step moves a node's larger neighbours, the small
    step its smaller ones. The smallest neighbour is an aggregate joined back, so a node with very
    many links is never gathered into one task.
    """
    if large:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low"))
        low = F.least("a", "low")
        moved = around.join(least, "a").where("b > a").select(low.alias("a"), "b")
    else:
        least = links.groupBy("b").agg(F.min("a").alias("low"))
        old = links.join(least, "b")
        moved = old.where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b")).unionByName(
            old.select(F.col("low").alias("a"), "b"))
    return moved.where("a < b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of ``links`` (a, b).

    Nodes are comparable values; nulls and self-links are ignored. Each round is written to the
    shared work folder, and rounds end when the links no longer change, after a number of rounds
    that grows with the logarithm of the longest chain.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    now, seen = store(spark, ordered, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        now = store(spark, _star(_star(now, True), False), "links")
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
