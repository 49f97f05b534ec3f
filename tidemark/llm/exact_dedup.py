"""Exact duplicate texts by a tree merge of digest runs.

Every input partition yields a run of text digests. Rounds of merges then combine ``fan_in``
runs at a time: each round aggregates by (digest, merged run), so equal digests of neighbouring
runs meet, one row per digest survives with the identifier to keep and the number of copies, and
the work stays spread over all tasks by digest. A digest that a third of the corpus shares has at
most one row per run after the map side of the first round, and ``fan_in`` rows per merge after
it. Texts never leave their partition; a digest counts as equal only if the length and a second,
independent hash agree as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.rows import keep_winners, text_key
from tidemark.session import store

SAME_TEXT = ["digest", "n_bytes", "check"]


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        texts = [(t or "").encode("utf-8", "surrogatepass").lower() for t in b["text"]]
        b["digest"] = [hashlib.sha256(t).hexdigest() for t in texts]
        b["n_bytes"] = [len(t) for t in texts]
        b["check"] = [xxhash.xxh64_intdigest(t) >> 1 for t in texts]
        yield b.drop(columns="text")


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``row_key`` and the digest of its normalised text.

    A-Z are lower-cased and nothing else is changed; a null text counts as empty.
    """
    part = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("row_key"),
                       F.col(text_col).cast("string").alias("text"))
    fields = [part.schema["doc_id"], part.schema["row_key"], T.StructField("digest", T.StringType()),
              T.StructField("n_bytes", T.LongType()), T.StructField("check", T.LongType())]
    return part.mapInPandas(_digest, T.StructType(fields))


def merge_runs(digests: DataFrame, keep: str = "largest", fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row per distinct text: digest columns, ``keep_id`` and ``copies``.

    Partitions are numbered into ``fan_in ** rounds`` runs and each round merges ``fan_in`` of them.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    runs = digests.select(*SAME_TEXT, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"),
                          (F.spark_partition_id() % fan_in**rounds).alias("run"))
    for _ in range(rounds):
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy(*SAME_TEXT, "run")
                .agg(best("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))
    return runs.drop("run")


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """For every row the identifier that stays of its group of equal texts.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Null texts equal
    the empty text. Null identifiers never win against others; a group of only null identifiers
    keeps null. Rows that repeat identifier and text are all marked kept; ``drop_exact_copies``
    leaves one of them. An empty table gives an empty result.
    """
    rows = store(spark, text_digests(docs, id_col, text_col), "text-digests")
    groups = merge_runs(rows, keep).where("copies > 1")
    joined = rows.join(groups, SAME_TEXT, "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    rows = store(spark, text_digests(docs, id_col, text_col), "text-digests")
    best = merge_runs(rows, keep).select(*(F.col(c).alias(f"best_{c}") for c in (*SAME_TEXT, "keep_id")))
    same = reduce(and_, (F.col(c) == F.col(f"best_{c}") for c in SAME_TEXT)) & F.col("doc_id").eqNullSafe(F.col("best_keep_id"))
    winners = rows.join(best, same, "left_semi").groupBy("doc_id", *SAME_TEXT).agg(F.min("row_key").alias("row_key"))
    return keep_winners(spark, docs, rows, winners, id_col, text_col)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``; the largest ``doc_id`` of equal texts stays."""
    return exact_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"))
