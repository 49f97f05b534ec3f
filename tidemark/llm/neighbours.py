"""Approximate nearest neighbours by cross-polytope hashing with multiprobe and exact reranking.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns each unit
vector, and the vector is filed under the signed axis nearest to it. Larger tables of vectors use the
axes of several rotations together, so that the buckets grow in number and not in size. Independent
sets of rotations give several hash tables. A query looks up its own bucket and the next nearest ones
in every table, and all vectors filed there are compared with it exactly.

Buckets with many vectors or many queries are split into blocks of bounded size; each pair of blocks
is one matrix product that returns the best few vectors for each query, so no pairs are emitted
beyond the results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import store

BLOCK = 4096        # most vectors and most queries that are compared at once
GROUP = 8192        # mean number of vectors and queries that one call of a worker receives
BUCKET = 128        # vectors a bucket should hold, so that buckets grow in number and not in size
SLICE = 256         # vectors hashed at once
SAMPLE = 200        # queries on which the number of probes is fitted
MOST_PROBES = 256   # beyond these, larger buckets are tried


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation number ``table`` of each row, padded with zeros to a power of two."""
    n, width = vectors.shape
    size = 1 << max(0, width - 1).bit_length()
    out = np.zeros((n, size))
    out[:, :width] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        out *= flip
        step = 1
        while step < size:
            pairs = out.reshape(n, -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return out


def axis_counts(size: int, buckets: int) -> list[int]:
    """How many coordinates each rotation of a table offers, so that the table has up to ``buckets`` buckets.

    The first rotation always offers all ``size`` axes. Each further one multiplies the buckets by
    twice its number of coordinates.
    """
    counts, finer = [size], buckets // (2 * size)
    while finer >= 2:
        counts.append(min(size, 1 << (finer.bit_length() - 2)))
        finer //= 2 * counts[-1]
    return counts


def nearest_buckets(vectors: np.ndarray, table: int, buckets: int, probes: int) -> np.ndarray:
    """Numbers of up to ``probes`` buckets of each unit vector, nearest first.

    A bucket is one signed axis of every rotation; it is near when the vector reaches far along all
    of them. The best sums extend the best sums over fewer rotations, so only those are kept.
    """
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = []
    for start in range(0, len(vectors), SLICE):
        part = vectors[start:start + SLICE]
        reach, codes = np.zeros((len(part), 1)), np.zeros((len(part), 1), np.int64)
        for step, count in enumerate(axis_counts(size, buckets)):
            turned = rotate(part, table + 1000 * step)[:, :count]
            both = np.concatenate([turned, -turned], axis=1)
            reach = (reach[:, :, None] + both[:, None, :]).reshape(len(part), -1)
            codes = (codes[:, :, None] * 2 * count + np.arange(2 * count)).reshape(len(part), -1)
            best = reach.argmax(axis=1)[:, None] if probes == 1 else np.argsort(-reach, axis=1, kind="stable")[:, :probes]
            reach, codes = np.take_along_axis(reach, best, 1), np.take_along_axis(codes, best, 1)
        out.append(codes)
    return np.concatenate(out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(queries: np.ndarray, found: np.ndarray) -> np.ndarray:
    dot = lambda a, b: np.einsum("ij,ij->i", a, b)
    return np.clip(dot(queries, found) / (np.sqrt(dot(queries, queries)) * np.sqrt(dot(found, found))), -1, 1)


def _best(asks: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest identifiers of one block for each query of one block, except the query itself."""
    order = np.argsort(ids[~asks], kind="stable")
    there, rows = ids[~asks][order], vectors[~asks][order]
    wants, queries = ids[asks], vectors[asks]
    if not len(there) or not len(wants):
        return pd.DataFrame({"query_id": wants[:0], "vec_id": there[:0], "score": np.zeros(0)})
    starts = np.flatnonzero(np.append(True, there[1:] != there[:-1]))
    sizes = np.diff(np.append(starts, len(there)))
    rows_unit, out = _unit(rows), []
    for i in range(0, len(wants), 256):
        # rounded, so that equal vectors tie and the smaller identifier, which comes first, wins
        scores = np.round(_unit(queries[i:i + 256]) @ rows_unit.T, 12)
        scores[wants[i:i + 256, None] == there[None, :]] = -np.inf
        # an identifier with several vectors takes one place, that of its nearest
        top = np.argsort(-np.maximum.reduceat(scores, starts, axis=1), axis=1, kind="stable")[:, :k]
        q, own = np.repeat(np.arange(len(top)), top.shape[1]), top.ravel()
        c = starts[own]
        for step in range(1, sizes.max()):
            other = starts[own] + np.minimum(step, sizes[own] - 1)
            c = np.where(scores[q, other] > scores[q, c], other, c)
        real = np.isfinite(scores[q, c])
        out.append(np.stack([q[real] + i, c[real]]))
    q, c = np.concatenate(out, axis=1)
    return pd.DataFrame({"query_id": wants[q], "vec_id": there[c], "score": _cosines(queries[q], rows[c])})


def _best_of_blocks(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """The results of every pair of blocks that one call receives."""
    asks, ids, vectors = group["asks"].to_numpy(bool), group["id"].to_numpy(), group["vector"].to_numpy()
    return pd.concat([_best(asks[at], ids[at], np.stack(vectors[at]).astype(np.float64), k)
                      for at in group.groupby(["bucket", "rows", "queries"]).indices.values()])


def _search(spark: SparkSession, filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Best candidates of queries and vectors that share a ``bucket``, block by block."""
    sizes = store(spark, filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).join(
        asked.groupBy("bucket").agg(F.count(F.lit(1)).alias("m")), "bucket").select(
        "bucket", "n", "m", F.ceil(F.col("n") / BLOCK).alias("rows"), F.ceil(F.col("m") / BLOCK).alias("queries")), "bucket-sizes")
    sent = sizes.agg(F.sum(F.expr("n * queries + m * rows"))).first()[0] or 0
    blocks = sizes.select("bucket", "rows", "queries")

    def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        return side.join(blocks, "bucket").select("bucket", "id", "vector", F.lit(asks).alias("asks"), mine, every)

    both = dealt(filed, "rows", "queries", False).unionByName(dealt(asked, "queries", "rows", True))
    kind = dict(filed.dtypes)["id"]
    return both.groupBy(F.pmod(F.xxhash64("bucket", "rows", "queries"), F.lit(sent // GROUP + 1))).applyInPandas(
        lambda g: _best_of_blocks(g, k), f"query_id {kind}, vec_id {kind}, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def fit_probes(rows: DataFrame, k: int, tables: int, recall: float) -> tuple[int, int]:
    """Buckets a table and probes a query with which hashing finds the share ``recall`` of true neighbours.

    The true neighbours of up to ``SAMPLE`` queries are found in one pass over all vectors. Buckets
    are as many as ``BUCKET`` vectors in each allow, or fewer where the vectors are so evenly spread
    that a query would need more than ``MOST_PROBES`` of them.
    """
    asks = rows.where("asks").select("id", "vector").distinct().orderBy(F.xxhash64("id"), "vector").limit(SAMPLE).collect()
    sample = {}
    for number, row in enumerate(asks):
        sample.setdefault(len(row["vector"]), []).append((number, row["id"], row["vector"]))
    sample = {width: (np.array([n for n, _, _ in same]), np.array([i for _, i, _ in same]), _unit(np.array([v for _, _, v in same])))
              for width, same in sample.items()}

    def compare(batches):
        for batch in batches:
            for width, same in batch.groupby(batch["vector"].map(len)):
                if width in sample:
                    numbers, own, queries = sample[width]
                    vectors = _unit(np.stack(same["vector"].to_numpy()).astype(np.float64))
                    scores = queries @ vectors.T
                    scores[own[:, None] == same["id"].to_numpy()[None, :]] = -np.inf
                    top = np.argsort(-scores, axis=1)[:, :k]
                    q, c = np.repeat(np.arange(len(top)), top.shape[1]), top.ravel()
                    real = np.isfinite(scores[q, c])
                    yield pd.DataFrame({"query": numbers[q[real]], "score": scores[q[real], c[real]],
                                        "vector": pd.Series(list(vectors[c[real]]), dtype=object)})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    pairs = rows.select("id", "vector").mapInPandas(compare, "query long, score double, vector array<double>").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "vector").collect()
    buckets = max(1, rows.count() // BUCKET)
    while pairs:
        widest = 2 << max(0, max(sample) - 1).bit_length()
        most = MOST_PROBES if buckets >= 2 * widest else max(widest, MOST_PROBES)
        needed = []
        for width, (numbers, _, queries) in sample.items():
            same = [(p["query"], p["vector"]) for p in pairs if len(p["vector"]) == width]
            if same:
                place = np.searchsorted(numbers, [q for q, _ in same])
                near = np.array([v for _, v in same])
                first = np.full(len(same), most + 1)
                for table in range(tables):
                    hit = nearest_buckets(queries, table, buckets, most)[place] == nearest_buckets(near, table, buckets, 1)
                    first = np.minimum(first, np.where(hit.any(axis=1), hit.argmax(axis=1) + 1, most + 1))
                needed.extend(first)
        probes = int(np.quantile(needed, recall, method="higher"))
        if probes <= most:
            return buckets, probes
        buckets //= 2
    return buckets, 1


def nearest(spark: SparkSession, vectors: DataFrame, is_query: str, k: int = 5, tables: int = 12, recall: float = 0.95,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is an SQL condition that marks the queries; every other row is a candidate of
    theirs, other queries included. Vectors that are null, zero or hold null or non-finite
    components take no part, and only vectors of equal length are compared. Ties go to the smaller
    identifier. Queries for which hashing finds fewer than ``k`` vectors are compared with all.
    Repeated rows count once, and an identifier with several vectors is as near as its nearest one.

    ``recall`` is the share of true neighbours to find. The number of probes that reaches it is
    fitted on a bounded sample of the queries (see ``fit_probes``); the number of buckets grows with
    the number of vectors, so a query is compared with a falling share of them.
    """
    clean = (F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")).where(clean)
    buckets, probes = fit_probes(rows, k, tables, recall)

    def hashes(found: int):
        @F.pandas_udf("array<array<long>>")
        def near(batch: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(batch), dtype=object)
            for _, same in batch.groupby(batch.map(len)):
                matrix = _unit(np.stack(same.to_numpy()))
                codes = np.stack([nearest_buckets(matrix, t, buckets, found) for t in range(tables)], axis=1)
                for i, own in zip(same.index, codes):
                    out.iat[i] = own.tolist()
            return out
        return near

    hashed = store(spark, rows.groupBy("id", "vector").agg(F.max("asks").alias("asks")).withColumn(
        "near", hashes(1)("vector")), "hashed-vectors")

    def by_bucket(side: DataFrame) -> DataFrame:
        each = side.select("id", "vector", F.posexplode("near").alias("table", "codes"))
        return each.select("id", "vector", "table", F.explode("codes").alias("code")).select(
            F.concat_ws("-", F.size("vector"), "table", "code").alias("bucket"), "id", "vector")

    asked = store(spark, hashed.where("asks").select("id", "vector", hashes(probes)("vector").alias("near")), "hashed-queries")
    first = store(spark, _ranked(_search(spark, by_bucket(hashed), by_bucket(asked), k), k), "neighbours")
    full = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    by_length = lambda side: side.select(F.size("vector").cast("string").alias("bucket"), "id", "vector")
    short = store(spark, by_length(asked.join(full, "id", "left_anti")), "short-queries")
    if short.isEmpty():
        return first
    return first.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(
        _ranked(_search(spark, by_length(hashed), short, k), k))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one, searched among all."""
    return nearest(spark, spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 50 = 0")
