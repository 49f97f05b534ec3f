"""Packing tokenised documents into training sequences along a space-filling curve.

A document's tokens are hashed to signed directions and averaged, which projects it to a few
dimensions where similar documents lie close. A Hilbert curve through that space gives each
document a place, documents are sorted by it in ranges, and each range is cut into sequences, so
a sequence holds neighbours. Documents are cut wherever a sequence is full; only the last sequence
of a range needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.ranks import SINGLE_SPACE_PATTERN, SPACE_RUN, SPLIT_PATTERN, read_ranks

DIMENSIONS, BITS = 4, 8
END_OF_TEXT = 0


class DocumentEncoder:
    """Token ids and curve coordinates of texts, with the rank file at ``path``."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.any_text = tiktoken.Encoding("any", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.single_spaced = tiktoken.Encoding(
            "single", pat_str=SINGLE_SPACE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        size = self.any_text.n_vocab
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # 4,096 hashed features, each with a fixed direction
        directions = np.random.default_rng(0).standard_normal((4096, DIMENSIONS)).astype(np.float32)
        self.direction = directions[(np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)]

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids and one end-of-text id; a null text counts as empty."""
        by = self.any_text if text and SPACE_RUN.search(text) else self.single_spaced
        return np.array([*by.encode_ordinary(text or ""), END_OF_TEXT], self.kind)

    def coordinates(self, ids: np.ndarray) -> np.ndarray:
        return self.direction[ids].mean(axis=0, dtype=np.float64)


def _slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that only few texts and their ids are held at once."""
    for b in batches:
        for first in range(0, len(b), rows):
            yield b.iloc[first:first + rows]


@cache
def _encoder(path: str) -> DocumentEncoder:
    return DocumentEncoder(path)


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, integers of ``bits`` bits."""
    x = [c.astype(np.int64) for c in np.asarray(cells).T]
    for level in range(bits - 1, 0, -1):  # undo the rotations of each level of the curve
        low = (1 << level) - 1
        for i in range(len(x)):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ turn) >> level) & 1)
    return key


class Curve:
    """Places on the curve, scaled by the coordinates of a sample of documents."""

    def __init__(self, sample: np.ndarray):
        self.centre = sample.mean(axis=0) if len(sample) else np.zeros(DIMENSIONS)
        self.spread = sample.std(axis=0) + 1e-9 if len(sample) else np.ones(DIMENSIONS)

    def place(self, coordinates: np.ndarray, tie: np.ndarray) -> np.ndarray:
        """Sortable 63-bit place: the Hilbert key, then ``tie`` (31 bits) to spread equal documents."""
        scaled = (coordinates - self.centre) / self.spread / 6 + 0.5
        cells = np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        return (hilbert_key(cells, BITS) << 31) | tie


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = 1024, id_col: str = "doc_id",
         text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as unsigned little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, and ``ids``, the tokens themselves, unless
    ``with_ids`` is off. A null or empty text is one end-of-text id.
    Repeated rows are packed as often as they occur. An empty table gives an empty result.

    A sample of 100 documents a partition sets the scale of the curve and the borders of the
    ranges, so it affects their balance but not which documents are packed. Every document is
    tokenised once and its ids are shuffled once.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.xxhash64(F.col(id_col)).alias("hash"))
    share = 100 * parts / max(1, docs.count())

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = _encoder(tokenizer)
        for b in batches:
            yield pd.DataFrame({"at": [enc.coordinates(enc.encode(t)).tolist() for t in b["text"]], "hash": b["hash"]})

    drawn = rows.where(F.pmod(F.col("hash"), F.lit(1_000_000)) < share * 1_000_000)
    sample = drawn.select("text", "hash").mapInPandas(locate, "at array<double>, hash long").toPandas()
    at = np.array(sample["at"].tolist(), float).reshape(-1, DIMENSIONS)
    curve = Curve(at)
    places = np.sort(curve.place(at, sample["hash"].to_numpy(np.int64) & 0x7FFFFFFF))
    borders = places[(np.arange(1, parts) * len(places)) // parts] if len(places) else places

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = _encoder(tokenizer)
        for b in _slices(batches):
            ids = [enc.encode(t) for t in b["text"]]
            xy = np.array([enc.coordinates(i) for i in ids]).reshape(-1, DIMENSIONS)
            place = curve.place(xy, b["hash"].to_numpy(np.int64) & 0x7FFFFFFF)
            yield pd.DataFrame({"doc_id": b["doc_id"], "place": place, "ids": [i.tobytes() for i in ids],
                                "part": np.searchsorted(borders, place, "right").astype(np.int32)})

    id_field = rows.schema["doc_id"]
    encoded = rows.mapInPandas(encode, T.StructType([
        id_field, T.StructField("place", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("part", T.IntegerType())]))

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind, used, sequence = _encoder(tokenizer).kind, 0, TaskContext.get().partitionId() << 32
        for b in _slices(batches):
            out, pieces = [], []
            for doc_id, blob in zip(b["doc_id"], b["ids"]):
                ids = memoryview(np.frombuffer(blob, kind).astype("<u4")).cast("B")
                total, start = len(ids) // 4, 0
                while start < total:
                    n = min(total - start, length - used)
                    out.append((doc_id, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]), total, sequence, used))
                    if with_ids:
                        pieces.append(np.frombuffer(ids[4 * start:4 * (start + n)], "<i4"))
                    start, used = start + n, used + n
                    if used == length:
                        used, sequence = 0, sequence + 1
            laid = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            yield laid.assign(ids=pieces) if with_ids else laid

    fields = [T.StructField(c, T.LongType()) for c in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    return (encoded.repartitionById(parts, "part").sortWithinPartitions("place", "doc_id").select("doc_id", "ids")
            .mapInPandas(lay_out, T.StructType([id_field, *fields])))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 1,024 tokens.

    The rank file holds the vocabulary of ``byte_bpe_50k.json`` and gives the same ids faster.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark, spark.read.parquet(f"{folder}/documents.parquet"), path, with_ids=False)
