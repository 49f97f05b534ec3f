"""Removal of passages that already occur in an earlier document, exact to the byte.

A passage of ``LENGTH`` bytes is removed wherever it also starts in a document with a smaller
identifier. Comparing all passages would move many times the corpus, so the search is narrowed
first. In every stretch of that length one short gram has the smallest hash; such anchors depend on
the stretch alone, so equal passages have equal anchors. Only anchors that occur in two documents
can lie in a repeated passage, and only their surroundings are sent on and compared.

There, prefix polynomial hashes give the hash of the passage at each start by one subtraction. The
passages are sorted by it, equal ones become neighbours, and each is checked byte by byte against
the one from the smallest document before it counts.

Anchors and surroundings travel as packed, compressed arrays. What repeats within one batch is settled there:
of equal surroundings only those of the smallest document are sent on, and the others are removed at
once. So a text that a third of the corpus shares reaches a task once per batch instead of once per
document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH, GRAM = 50, 20
STARTS = LENGTH - GRAM + 1  # passages that hold a given gram
AROUND = LENGTH + STARTS - 1  # bytes from the start of the first to the end of the last of them
_KEPT_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # enough to narrow the search, and a quarter less to send
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ANCHOR = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("known", "?")])
_PLACE = np.dtype([("doc", "<i8"), ("at", "<i4"), ("first", "u1"), ("end", "u1"),
                   ("text", f"V{AROUND}")])
_POINT = np.dtype([("doc", "<i8"), ("at", "<i4")])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("stop", "<i4")])
_STRETCH = 1 << 21
_NO_ID = np.iinfo(np.int64).max


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the gram at each position, by doubling polynomial hashes."""
    grown, size = {1: data.astype(np.uint64)}, 1
    while size * 2 <= GRAM:
        h = grown[size]
        grown[size * 2] = h[:-size] * _power(size) + h[size:]
        size *= 2
    total, done, n = np.zeros(len(data) - GRAM + 1, np.uint64), 0, len(data) - GRAM + 1
    for size in sorted(grown, reverse=True):
        if GRAM & size:
            total = total * _power(size) + grown[size][done:done + n]
            done += size
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of grams that are the smallest of some passage in ``data``."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(data)
    order = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.pad(_sliding(order, STARTS, np.minimum), STARTS - 1)
    found = np.flatnonzero(_sliding(least, STARTS, np.maximum) == order)
    return found, hashes[found]


def _joined(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of texts of about ``_STRETCH`` bytes: first, last + 1, their bytes and their ends."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= _STRETCH or i == len(texts) - 1:
            part = texts[first:i + 1]
            yield first, i + 1, np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(p) for p in part])
            first, size = i + 1, 0


def _bytes(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def _pack(rows: np.ndarray) -> bytes:
    """Compressed rows, numbers byte by byte in columns, which compresses better, and texts as they are."""
    data = rows.view(np.uint8).reshape(len(rows), -1)
    numbers = rows.dtype.itemsize - (AROUND if rows.dtype == _PLACE else 0)
    return zstandard.compress(data[:, :numbers].T.tobytes() + data[:, numbers:].tobytes(), 1)


def _unpack(packed: bytes, kind: np.dtype) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    numbers, n = kind.itemsize - (AROUND if kind == _PLACE else 0), len(data) // kind.itemsize
    rows = np.empty((n, kind.itemsize), np.uint8)
    rows[:, :numbers] = data[:n * numbers].reshape(numbers, n).T
    rows[:, numbers:] = data[n * numbers:].reshape(n, -1)
    return rows.view(kind).ravel()


def _to_documents(rows: np.ndarray, parts: int) -> pd.DataFrame:
    """``rows`` dealt so that those of one document meet in one part."""
    return _dealt(rows[np.argsort(rows["doc"], kind="stable")], (np.sort(rows["doc"]).astype(np.uint64) * _BASE) >> np.uint64(20), parts)


def _by_document(kind: np.dtype):
    """One row for each document, with all its values packed together."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = np.concatenate([_unpack(d, kind) for b in batches for d in b["data"]] or [np.zeros(0, kind)])
        rows = rows[np.argsort(rows["doc"], kind="stable")]
        cuts = np.append(np.flatnonzero(np.diff(_runs(rows["doc"]), prepend=-1)), len(rows)) if len(rows) else np.zeros(1, int)
        yield pd.DataFrame({"id": rows["doc"][cuts[:-1]], "found": [rows[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]})
    return run


def _dealt(rows: np.ndarray, by: np.ndarray, parts: int) -> pd.DataFrame:
    """``rows`` packed into one binary value for each part."""
    part = (by % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pd.DataFrame({"part": full.astype(np.int32),
                         "data": [_pack(rows[order[cuts[i]:cuts[i + 1]]]) for i in full]})


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Number of the run of equal keys that each sorted row belongs to."""
    new = np.zeros(len(keys[0]), bool)
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.cumsum(new)


def _find_anchors(parts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            texts, ids, found = _bytes(b["text"]), b["id"].to_numpy(np.int64), []
            for first, last, data, ends in _joined(texts):
                at, hashes = anchors(data)
                doc = np.searchsorted(ends, at, "right")
                inside = at + GRAM <= ends[doc]
                rows = np.zeros(int(inside.sum()), _ANCHOR)
                rows["hash"], rows["doc"] = hashes[inside] & _KEPT_BITS, ids[first:last][doc[inside]]
                rows["at"] = (at - np.concatenate([[0], ends])[doc])[inside]
                found.append(rows)
            rows = np.concatenate(found) if found else np.zeros(0, _ANCHOR)
            rows = rows[np.lexsort((rows["doc"], rows["hash"]))]
            group = _runs(rows["hash"])
            start = np.flatnonzero(np.diff(group, prepend=-1))
            end = np.append(start[1:], len(rows)) - 1
            if len(rows):
                rows["known"] = (rows["doc"][start] != rows["doc"][end])[group]
            # one row of a gram known to repeat goes where other batches send theirs, the rest anywhere
            alone = np.zeros(len(rows), bool)
            alone[start] = True
            yield _dealt(rows, np.where(alone | ~rows["known"], rows["hash"] >> np.uint64(16), rows["doc"].astype(np.uint64)), parts)
    return run


def _repeated_anchors(parts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = np.concatenate([_unpack(d, _ANCHOR) for b in batches for d in b["data"]] or [np.zeros(0, _ANCHOR)])
        rows = rows[np.lexsort((rows["doc"], rows["hash"]))]
        points = np.zeros(0, _POINT)
        if len(rows):
            group = _runs(rows["hash"])
            start = np.flatnonzero(np.diff(group, prepend=-1))
            end = np.append(start[1:], len(rows)) - 1
            rows = rows[rows["known"] | (rows["doc"][start] != rows["doc"][end])[group]]
            points = np.zeros(len(rows), _POINT)
            points["doc"], points["at"] = rows["doc"], rows["at"]
        yield _to_documents(points, parts)
    return run


def _settled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Surroundings to compare with other batches, and removed spans of those that a smaller document here has too.

    All places of the smallest document stay, as each of them may repeat a document of another batch.
    """
    key = rows["first"].astype(np.uint64) << np.uint64(8) | rows["end"]
    for word in np.ascontiguousarray(rows["text"]).view("<u8").reshape(len(rows), AROUND // 8).T:
        key = (key ^ (key >> np.uint64(32))) * _BASE + word
    order = np.lexsort((rows["doc"], key))
    same = _runs(key[order])
    least = order[np.flatnonzero(np.diff(same, prepend=-1))][same]
    later = rows["doc"][order] > rows["doc"][least]
    mine, source = order[later], least[later]
    equal = (rows["text"][mine] == rows["text"][source]) & (rows["first"][mine] == rows["first"][source]) & (
        rows["end"][mine] == rows["end"][source])
    gone = np.zeros(len(rows), bool)
    gone[mine[equal]] = True
    out = rows[gone & (rows["end"] >= rows["first"] + LENGTH)]
    spans = np.zeros(len(out), _SPAN)
    spans["doc"] = out["doc"]
    spans["start"] = out["at"] - (STARTS - 1) + out["first"]
    spans["stop"] = out["at"] - (STARTS - 1) + out["end"]
    return rows[~gone], _merged(spans)


def _merged(spans: np.ndarray) -> np.ndarray:
    """The same bytes in fewer spans: neighbours of one document that touch become one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["doc"]))]
    apart = (spans["doc"][1:] != spans["doc"][:-1]) | (spans["start"][1:] > spans["stop"][:-1])
    cuts = np.append(0, np.flatnonzero(apart) + 1)
    out = spans[cuts]
    out["stop"] = np.maximum.reduceat(spans["stop"], cuts)
    return out


def _surroundings(parts: int):
    """Bytes around each repeated anchor, padded beyond the text; ``first`` and ``end`` bound its own bytes.

    Rows marked ``settled`` hold removed spans instead.
    """
    edge = bytes(STARTS - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc, text, places in zip(b["id"].to_numpy(np.int64), _bytes(b["text"]), b["found"]):
                at = np.unique(np.frombuffer(places, _POINT)["at"])
                padded = np.frombuffer(edge + text + edge, np.uint8)
                at = at[at + GRAM <= len(text)]
                rows = np.zeros(len(at), _PLACE)
                around = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at] if len(at) else np.zeros((0, AROUND), np.uint8)
                rows["text"] = np.ascontiguousarray(around).view(f"V{AROUND}").ravel()
                rows["doc"], rows["at"] = doc, at
                rows["first"] = np.maximum(0, STARTS - 1 - at)
                rows["end"] = np.minimum(AROUND, len(text) - at + STARTS - 1)
                out.append(rows)
            rows, spans = _settled(np.concatenate(out) if out else np.zeros(0, _PLACE))
            anchor = _anchor_hashes(rows)
            order = np.argsort(anchor)  # similar surroundings side by side compress better
            yield _dealt(rows[order], (anchor[order] * _BASE) >> np.uint64(20), parts).assign(settled=False)
            yield _to_documents(spans, parts).assign(settled=True)
    return run


def _prefix_hashes(columns: np.ndarray) -> np.ndarray:
    """Hash of the first 0, 1, 2, ... bytes of each text; texts stand in columns."""
    out = np.zeros((len(columns) + 1, columns.shape[1]), np.uint64)
    for i, column in enumerate(columns):
        out[i + 1] = out[i] * _BASE + column + np.uint64(1)
    return out


def _texts(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows["text"]).view(np.uint8).reshape(len(rows), AROUND)


def _anchor_hashes(rows: np.ndarray) -> np.ndarray:
    return _prefix_hashes(np.ascontiguousarray(_texts(rows)[:, STARTS - 1:STARTS - 1 + GRAM].T))[-1]


def _covered(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed spans (doc, start, end) among surroundings sorted by document."""
    text = _texts(rows)
    prefix = _prefix_hashes(np.ascontiguousarray(text.T))
    hit = np.zeros((len(rows), STARTS + 1), bool)
    for s in range(STARTS):
        inside = np.flatnonzero((rows["first"] <= s) & (rows["end"] >= s + LENGTH))
        if not len(inside):
            continue
        whole = (prefix[s + LENGTH] - prefix[s] * _power(LENGTH))[inside]
        by = np.argsort(whole, kind="stable")  # the smallest document of equal passages stays first
        order = inside[by]
        same = _runs(whole[by])
        first = order[np.flatnonzero(np.diff(same, prepend=-1))][same]
        later = rows["doc"][order] > rows["doc"][first]
        mine, source = order[later], first[later]
        hit[mine, s] = (text[mine, s:s + LENGTH] == text[source, s:s + LENGTH]).all(axis=1)
    # runs of neighbouring starts make one span
    change = np.diff(hit.astype(np.int8), axis=1, prepend=0)
    row, start = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1]
    at = rows["at"][row].astype(np.int64) - (STARTS - 1)
    return rows["doc"][row], at + start, at + end - 1 + LENGTH


def _repeated_spans(parts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, found = [np.zeros(0, _PLACE)], [np.zeros(0, _SPAN)]
        for b in batches:
            for data, settled in zip(b["data"], b["settled"]):
                (found if settled else places).append(_unpack(data, _SPAN if settled else _PLACE))
        rows = np.concatenate(places)
        anchor = _anchor_hashes(rows)
        order = np.argsort(anchor)
        rows, group, at = rows[order], _runs(anchor[order]), 0
        while at < len(rows):  # whole anchors, about 20,000 surroundings at a time
            end = int(np.searchsorted(group, group[min(at + 20_000, len(rows)) - 1], "right"))
            part = rows[at:end]
            doc, start, stop = _covered(part[np.argsort(part["doc"], kind="stable")])
            spans = np.zeros(len(doc), _SPAN)
            spans["doc"], spans["start"], spans["stop"] = doc, start, stop
            found.append(spans)
            at = end
        yield _to_documents(np.concatenate(found), parts)
    return run


def spans_of(starts: np.ndarray, stops: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Maximal runs covered by the given spans."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, stops, -1)
    on = np.diff((np.cumsum(depth)[:size] > 0).astype(np.int8), prepend=0, append=0)
    return list(zip(np.flatnonzero(on == 1).tolist(), np.flatnonzero(on == -1).tolist()))


def remove_repeats(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without passages of ``LENGTH`` bytes that also start in a document with a smaller id.

    Returns ``doc_id``, ``spans`` (maximal removed byte ranges as start and end), ``n_bytes`` and
    ``kept`` (the remaining bytes). Null texts count as empty. A null identifier counts as the
    largest. Rows that share an identifier count as one document. An empty table gives an empty result.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    packed = "part int, data binary"
    found = texts.mapInPandas(_find_anchors(parts), packed).repartitionById(parts, "part")
    one_row = "id long, found binary"
    places = found.mapInPandas(_repeated_anchors(parts), packed).repartitionById(parts, "part").mapInPandas(
        _by_document(_POINT), one_row)
    around = texts.join(places, "id").mapInPandas(
        _surroundings(parts), f"{packed}, settled boolean").repartitionById(parts, "part")
    spans = around.mapInPandas(_repeated_spans(parts), packed).repartitionById(parts, "part").mapInPandas(
        _by_document(_SPAN), one_row)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for doc, text, spans in zip(b["id"].to_numpy(np.int64), _bytes(b["text"]), b["found"]):
                removed, kept, last = [], [], 0
                if spans is not None:
                    at = np.frombuffer(spans, _SPAN)
                    removed = spans_of(at["start"], at["stop"], len(text))
                for start, stop in removed:
                    kept.append(text[last:start])
                    last = stop
                out.append((None if doc == _NO_ID else doc, [{"start": s, "stop": e} for s, e in removed], len(text),
                            b"".join([*kept, text[last:]])))
            yield pd.DataFrame(out, columns=["doc_id", "spans", "n_bytes", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(spans, "id", "left").mapInPandas(cut, T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
        T.StructField("n_bytes", T.LongType()), T.StructField("kept", T.BinaryType())]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each of all ``documents``, and the digest of what stays."""
    out = remove_repeats(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def removed_by_definition(texts: dict[int, str]) -> dict[int, bytes]:
    """The same result by comparing every passage, for small tables and tests."""
    first: dict[bytes, int] = {}
    data = {i: t.encode() for i, t in sorted(texts.items())}
    kept = {}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - LENGTH + 1):
            if first.setdefault(t[s:s + LENGTH], i) < i:
                gone[s:s + LENGTH] = True
        kept[i] = bytes(np.frombuffer(t, np.uint8)[~gone])
    return kept
