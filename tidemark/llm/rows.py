"""Row-level helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import store


def free_name(df: DataFrame, base: str) -> str:
    """``base``, extended by underscores until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_key(text: Column) -> Column:
    """Short key that tells rows of one identifier but different texts apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def group_winners(members: DataFrame, largest: bool) -> DataFrame:
    """``doc_id`` and ``row_key`` of the row with the largest or smallest identifier of each ``group``."""
    best = (F.max if largest else F.min)(F.struct("doc_id", "row_key"))
    return members.groupBy("group").agg(best.alias("winner")).select("winner.*")


def keep_winners(spark: SparkSession, docs: DataFrame, members: DataFrame, winners: DataFrame, id_col: str,
                 text_col: str) -> DataFrame:
    """Rows of ``docs`` without those that lose to another row of their group.

    ``members`` has ``doc_id`` and ``row_key`` (``text_key`` of the row) of each row, ``winners`` those
    that stay. Both meet on the row itself and not on its group, so a group that holds a third of all rows
    is spread like any other rows. Rows that repeat both identifier and text count as one, of which one
    copy stays.
    """
    rows = members.groupBy("doc_id", "row_key").agg(F.count(F.lit(1)).alias("copies"))
    best = winners.select(F.col("doc_id").alias("best_id"), F.col("row_key").alias("best_key"))
    stays = F.col("best_key").isNotNull()
    marked = store(spark, rows.join(best, F.col("doc_id").eqNullSafe(F.col("best_id")) & (F.col("row_key") == F.col("best_key")), "left")
                   .select("doc_id", "row_key", "copies", stays.alias("stays")).where("not stays or copies > 1"), "group-members")

    key = free_name(docs, "_row_key")
    keyed = docs.withColumn(key, text_key(F.col(text_col)))

    def matched(pairs: DataFrame, how: str) -> DataFrame:
        p = pairs.select(F.col("doc_id").alias("_pair_id"), F.col("row_key").alias("_pair_key"))
        return keyed.join(p, keyed[id_col].eqNullSafe(p["_pair_id"]) & (keyed[key] == p["_pair_key"]), how)

    repeated = marked.where("stays and copies > 1")
    if repeated.isEmpty():
        return matched(marked.where("not stays"), "left_anti").drop(key)
    rest = matched(marked.where("not stays or copies > 1"), "left_anti")
    return rest.unionByName(matched(repeated, "left_semi").dropDuplicates([id_col, key])).drop(key)
