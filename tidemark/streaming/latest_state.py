"""Streaming curation: the latest version of every key, maintained by Spark's state store.

A streaming aggregation keyed by ``article_id`` keeps, per key, the latest delivery (and the
latest score) seen so far; in update mode each micro-batch emits the keys it changed with their
new state. ``foreachBatch`` writes those rows to a change log folder named after the batch id, once: a
batch replayed after a failure finds its committed output and writes nothing, so nothing is
doubled and nothing is deleted. The checkpoint (offsets and state) lives under the job's folder, so a stopped query
restarts where it stopped. The current table is the last change per key, read from the log.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import articles as art
from tidemark.sources import tables
from tidemark.sources.snapshots import committed_attempt, committed_snapshots, is_directory, write_once


MICRO_BATCHES = 8


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``table`` with its declared schema.

    ``{folder}/{table}.parquet`` may be a folder of Parquet files (each new file is new input) or
    a single file, which is then picked out of ``folder`` by name. Every micro-batch opens the whole
    state, so by default a run takes the files in at most ``MICRO_BATCHES`` of them, however many
    there are: the work then grows with the input and not with its square.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if files_per_batch is None:
        files_per_batch = max(1, math.ceil(len(tables.read_table(spark, folder, table).inputFiles()) / MICRO_BATCHES))
    reader = spark.readStream.schema(tables.SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.option("pathGlobFilter", "*.parquet").parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _write_changes(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        write_once(batch.sparkSession, f"{root}/changes/batch={batch_id:012d}",
                   lambda target: rows.write.mode("errorifexists").parquet(target))
    return sink


def run_to_completion(updates: DataFrame, root: str, name: str) -> None:
    """Run a keyed streaming aggregation until all available input is processed."""
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(_write_changes(root))
         .trigger(availableNow=True)
         .queryName(name)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def current_state(spark: SparkSession, root: str, key: str = "article_id") -> DataFrame:
    """The last change per key across every committed batch of the change log."""
    batches = committed_snapshots(spark, f"{root}/changes")
    if not batches:
        raise RuntimeError(f"no committed micro-batch under {root}/changes")
    log = spark.read.parquet(*[committed_attempt(spark, f"{root}/changes/batch={b}") for b in batches])
    row = F.struct(*[c for c in log.columns if c not in (key, "_batch")])
    latest = log.groupBy(key).agg(F.max_by(row, F.col("_batch")).alias("r"))
    return latest.select(key, "r.*")


def article_updates(stream: DataFrame) -> DataFrame:
    """Per article_id: latest delivery so far and the number of deliveries."""
    row = F.struct(*[F.col(c) for c in art.RAW_COLUMNS[1:]])
    return (stream.filter(F.col("article_id").isNotNull())
            .groupBy("article_id")
            .agg(F.min_by(row, art.article_order()).alias("a"), F.count(F.lit(1)).alias("deliveries")))


def stream_articles(spark: SparkSession, folder: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the article stream to completion and return the latest delivery per article."""
    run_to_completion(article_updates(read_stream(spark, folder, "news_articles", files_per_batch)), root,
                      f"articles_{abs(hash(root)) % 10**8}")
    st = current_state(spark, root)
    return st.select("article_id", "a.*", "deliveries")


def stream_articles_and_scores(spark: SparkSession, folder: str, root: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Run the unioned article and score streams keyed by article_id; return both latest parts."""
    a = read_stream(spark, folder, "news_articles", files_per_batch)
    s = read_stream(spark, folder, "article_scores", files_per_batch)
    a_row = F.struct(*[F.col(c) for c in art.RAW_COLUMNS[1:]])
    s_row = F.struct("model", "label", "confidence", "scored_at")
    null_a = F.lit(None).cast(a.select(a_row.alias("x")).schema["x"].dataType)
    null_s = F.lit(None).cast(s.select(s_row.alias("x")).schema["x"].dataType)
    events = (a.select("article_id", a_row.alias("a"), null_s.alias("s"))
              .unionByName(s.select("article_id", null_a.alias("a"), s_row.alias("s"))))
    a_order = F.when(F.col("a").isNotNull(), F.struct(
        (-F.unix_micros(F.col("a.ingested_at"))).alias("t"),
        F.struct(F.col("a.title").isNotNull().cast("int"), F.col("a.title")).alias("ti"),
        F.struct(F.col("a.description").isNotNull().cast("int"), F.col("a.description")).alias("de")))
    conf = F.col("s.confidence")
    ok = conf.isNotNull() & ~F.isnan(conf)
    s_order = F.when(F.col("s").isNotNull(), F.struct(
        (-F.unix_micros(F.col("s.scored_at"))).alias("t"),
        (1 - ok.cast("int")).alias("cm"), (-F.when(ok, conf).otherwise(0.0)).alias("c"),
        F.struct(F.col("s.label").isNotNull().cast("int"), F.col("s.label")).alias("l"),
        F.struct(F.col("s.model").isNotNull().cast("int"), F.col("s.model")).alias("m")))
    updates = events.filter(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.min_by("a", a_order).alias("a"), F.min_by("s", s_order).alias("s"))
    run_to_completion(updates, root, f"sentiment_{abs(hash(root)) % 10**8}")
    return current_state(spark, root)
