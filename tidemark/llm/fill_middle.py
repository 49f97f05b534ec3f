"""Fill-in-the-middle training texts by block rotation, and the way back.

A text is cut in three at word boundaries: prefix, middle and suffix. A sentinel goes in front of
each block, and the blocks are exchanged inside one byte buffer. Two neighbouring blocks change
places by a rotation: reverse each, then reverse both together. Rotations undo themselves, so the
original text comes back exactly from the result and its form alone.

Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain`` texts stay
as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import free_name

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Settings:
    """How many texts in a hundred are rearranged, how many of those in the ``spm`` form, and the sentinels."""

    share: int = 50
    spm_share: int = 80
    seed: int = 42
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = self.sentinels
        starts = {m[:1] for m in marks}
        if b"" in starts or any(a.startswith(b) for a in marks for b in marks if a is not b):
            raise ValueError("sentinels must not be empty or begin with one another")
        if any(m[i:i + 1] in starts for m in marks for i in range(1, len(m))):
            raise ValueError("the first character of a sentinel may stand nowhere else in a sentinel")

    @property
    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.suffix.encode(), self.middle.encode()


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, and white space at the end."""
    data = np.frombuffer(text, np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    last = ~space
    last[:-1] &= space[1:]
    last[-1:] = True
    return np.flatnonzero(last) + 1


def code_points(text: bytes | bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rotate(data: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:cut`` and ``cut:end`` in place by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        view[a:b] = view[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str, settings: Settings) -> bytearray:
    """``text``, cut at the bytes ``first`` and ``second``, with sentinels and in the order of ``form``."""
    prefix, suffix, middle = settings.sentinels
    data = bytearray(text)
    data[second:second] = suffix
    data[first:first] = middle
    data[0:0] = prefix
    middle_at = len(prefix) + first
    suffix_at = middle_at + len(middle) + second - first
    rotate(data, middle_at, suffix_at, len(data))
    if form == SPM:
        rotate(data, 0, middle_at, middle_at + len(data) - suffix_at)
    return data


def restore(output: bytes, form: str, settings: Settings) -> bytearray:
    """The text that ``rearrange`` was given."""
    prefix, suffix, middle = settings.sentinels
    data = bytearray(output)
    middle_at = data.index(middle)
    if form == SPM:
        rotate(data, 0, data.index(prefix), middle_at)
    suffix_at = data.index(suffix)
    rotate(data, suffix_at, middle_at, len(data))
    second = suffix_at + len(data) - middle_at
    del data[second:second + len(suffix)]
    del data[suffix_at:suffix_at + len(middle)]
    del data[:len(prefix)]
    return data


def _draw(digest: Column, number: int) -> Column:
    """Digits ``8 * number`` to ``8 * number + 7`` of a hexadecimal digest as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text",
                   result: str = "fim") -> DataFrame:
    """``docs`` with a column ``result`` that holds the rearranged text and how it was made.

    Its fields are ``form``, ``units`` (words of the text), ``prefix_chars`` and ``middle_chars`` (code
    points; null for plain texts) and ``output``. Cuts and form depend on the identifier and the seed
    only, so repeated rows get equal results; a null identifier counts as an empty one. Null texts
    count as empty; empty texts and texts that hold a sentinel stay plain. An existing column called
    ``result`` is replaced, all others stay.
    """
    @F.pandas_udf("units long, prefix_chars long, middle_chars long, output binary")
    def make(texts: pd.Series, forms: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = []
        for text, form, a, b in zip(texts, forms, one, two):
            ends = unit_ends(text)
            if form == PLAIN:
                rows.append((len(ends), None, None, None))
                continue
            first, second = (int(ends[k - 1]) if k else 0 for k in sorted((a % (len(ends) + 1), b % (len(ends) + 1))))
            rows.append((len(ends), code_points(text[:first]), code_points(text[first:second]),
                         bytes(rearrange(text, first, second, form, settings))))
        made = pd.DataFrame(rows, columns=["units", "prefix_chars", "middle_chars", "output"])
        return made.astype({"units": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    text, form, made = free_name(docs, "_text"), free_name(docs, "_form"), free_name(docs, "_made")
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    marked = (F.col(text) == "") | F.lit(False)
    for sentinel in (settings.prefix, settings.suffix, settings.middle):
        marked = marked | F.contains(F.col(text), F.lit(sentinel))
    chosen = (F.when(marked | (_draw(digest, 2) % 100 >= settings.share), PLAIN)
              .when(_draw(digest, 3) % 100 < settings.spm_share, SPM).otherwise(PSM))
    judged = docs.withColumn(text, F.coalesce(F.col(text_col).cast("string"), F.lit(""))).withColumn(form, chosen)
    done = judged.withColumn(made, make(F.col(text).cast("binary"), F.col(form), _draw(digest, 0), _draw(digest, 1)))
    fields = [F.col(form).alias("form"), *(F.col(f"{made}.{c}").alias(c) for c in ("units", "prefix_chars", "middle_chars")),
              F.coalesce(F.col(f"{made}.output").cast("string"), F.col(text)).alias("output")]
    return done.withColumn(result, F.struct(*fields)).drop(text, form, made)


def original_text(output: Column, form: Column, settings: Settings = Settings()) -> Column:
    """The exact text that was rearranged into ``output``."""
    @F.pandas_udf("binary")
    def undo(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([None if o is None else bytes(restore(o, f, settings)) for o, f in zip(outputs, forms)], dtype=object)

    moved = F.when(form != PLAIN, output.cast("binary"))
    return F.coalesce(undo(moved, form).cast("string"), output)


def document_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of all ``documents`` after rearranging them and restoring the result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    done = fill_in_middle(docs).select("doc_id", "fim.*")
    return done.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
