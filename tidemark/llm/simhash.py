"""Near-duplicate texts by SimHash fingerprints, with candidates pruned by pigeonring chains.

A fingerprint's 64 bits form a ring of four 16-bit segments. If two fingerprints differ in at
most ``t`` bits, some segment starts a chain in which, for every length l, the first l segments
together differ in at most l*t/4 bits. With t = 3 that allows 0, 1, 2 and 3 bits: the first
segment is equal and the second differs in one bit at most, so one of the second's halves is equal
too. Each distinct fingerprint is therefore filed under eight 24-bit keys; fingerprints that share
a key are checked along the chain first and in full last.

A key with many fingerprints is split into blocks; every pair of blocks is one unit of work of
bounded size. A unit returns the links of a spanning forest, never all pairs of a group, so a
group of copies of any size costs links in proportion to its members and loses none of its
connections.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import components
from tidemark.llm.rows import group_winners, keep_winners, text_key
from tidemark.session import store

SEGMENTS = 4
BLOCK = 2048
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z are lower-cased, words are runs of bytes other than ASCII white space, shingles are joined
    by one space and hashed with XXH64, repeats included. A text with fewer words has one shingle.
    A bit is set if it is set in more than half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _CHUNK):
        part = hashes[i:i + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``row_key`` and the signed 64-bit ``fingerprint`` of every row."""
    part = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("row_key"),
                       F.col(text_col).cast("string").alias("text"))

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values = np.array([fingerprint(t, shingle) for t in b["text"]], np.uint64)
            yield b.drop(columns="text").assign(fingerprint=values.view(np.int64))

    return part.mapInPandas(compute, T.StructType(
        [part.schema["doc_id"], part.schema["row_key"], T.StructField("fingerprint", T.LongType())]))


def chain_budgets(max_bits: int) -> list[int]:
    """Bits in which the first 1, 2, ... segments of a chain may differ together."""
    return [(length * max_bits) // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _spanning_links(ring: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(root, member) positions for each tree of linked values; ``ring`` starts with the equal segment."""
    width = 64 // SEGMENTS
    masks = [np.uint64(((1 << (width * n)) - 1) << (64 - width * n)) for n in range(2, SEGMENTS + 1)]
    budgets = chain_budgets(max_bits)[1:]
    rest, links = np.arange(len(ring)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        todo = [root]
        while todo and len(rest):
            diff = ring[rest] ^ ring[todo.pop()]
            near = np.arange(len(rest))
            for mask, budget in zip(masks, budgets):
                near = near[np.bitwise_count(diff[near] & mask) <= budget]
            if len(near):
                found = rest[near]
                rest = np.delete(rest, near)
                links += [(root, x) for x in found]
                todo += list(found)
    return links


def _sorted_runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of equal ``keys``, several at a time, from batches sorted by them."""
    held = None
    for b in batches:
        held = b if held is None else pd.concat([held, b], ignore_index=True)
        last = (held[keys] == held[keys].iloc[-1]).all(axis=1).to_numpy()
        if not last.all():
            yield held[~last]
            held = held[last].reset_index(drop=True)
    if held is not None:
        yield held


def near_links(spark: SparkSession, prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most ``max_bits`` (0 to 3) apart.

    ``prints`` has distinct fingerprints. The links span each connected group.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - 1}")
    width = 64 // SEGMENTS
    turned = [F.col("fingerprint") if i == 0 else F.shiftleft("fingerprint", width * i).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - width * i)) for i in range(SEGMENTS)]
    starts = F.array(*(F.struct(F.lit(i).alias("start"), t.alias("ring")) for i, t in enumerate(turned)))
    half = width // 2
    first = F.shiftrightunsigned("ring", 64 - width)
    halves = F.array(*(F.struct(F.lit(h).alias("half"), F.shiftrightunsigned("ring", 64 - width - half * (h + 1)).bitwiseAND(
        F.lit((1 << half) - 1)).alias("bits")) for h in range(2)))
    filed = (prints.select("fingerprint", F.inline(starts)).select("*", F.inline(halves))
             .select((((F.col("start") * 2 + F.col("half")).cast("long") * (1 << width) + first) * (1 << half)
                      + F.col("bits")).alias("key"), "ring", "start"))
    filed = store(spark, filed, "fingerprint-keys")
    shared = filed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("ring"), F.col("blocks")).cast("int")
    units = (filed.join(shared, "key").withColumn("mine", mine)
             .select("key", "ring", "start", "mine", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "ring", "start"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in _sorted_runs(batches, ["key", "low", "high"]):
            ring, start = runs["ring"].to_numpy(np.int64).view(np.uint64), runs["start"].to_numpy(np.uint64)
            back = np.uint64(width) * start
            value = np.where(start == 0, ring, (ring >> back) | (ring << (np.uint64(64) - back) % np.uint64(64))).view(np.int64)
            keys = runs[["key", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = []
            for lo, hi in zip([0, *cuts], [*cuts, len(runs)]):
                found += [(lo + i, lo + j) for i, j in _spanning_links(ring[lo:hi], max_bits)]
            at = np.array(found, np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": value[at[:, 0]], "b": value[at[:, 1]]})

    order = ["key", "low", "high"]
    return units.repartition(*order).sortWithinPartitions(*order).mapInPandas(link, "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``row_key``, ``fingerprint`` (hex) and ``component_id`` for every row.

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest ``doc_id`` reachable over links. Texts without words (null, empty, white space)
    have fingerprint zero and are linked like any other. Equal texts and repeated rows share a
    component. Null identifiers are ignored when the smallest is chosen. An empty table gives an
    empty result.
    """
    rows = store(spark, fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = store(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = components(spark, near_links(spark, prints, max_bits))
    labelled = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least_id")
    least = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", "row_key", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with the row of the smallest identifier of each near-duplicate group."""
    found = near_duplicates(spark, docs, id_col, text_col, shingle, max_bits)
    members = found.select("doc_id", "row_key", F.col("component_id").alias("group"))
    return keep_winners(spark, docs, members, group_winners(members, largest=False), id_col, text_col)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, at most three bits apart."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet")).drop("row_key")
