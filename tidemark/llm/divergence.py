"""How the wording of each source differs from that of the other sources in its language.

Words are found by one translation table over the bytes of a text: it lowers A-Z and blanks
everything that is neither a letter nor part of a non-ASCII character, so that splitting at white
space leaves the words. One counter per document gives occurrences and document frequencies, which
are added up per batch before anything is shuffled.

Shares are whole numbers per billion with ``smooth`` occurrences added to every word, so results do
not depend on the order of additions. Distances between sources come from blocks of words: each
task compares all sources of a language over a few thousand words and returns partial sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import store

BILLION = 10**9
BLOCK = 4096  # words compared in one task

#: Upper to lower case, and all other ASCII characters but letters to spaces.
WORD_BYTES = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word per language and source, added up over a batch."""
    for b in batches:
        times, documents = defaultdict(Counter), defaultdict(Counter)
        for lang, source, text in zip(*(b.column(c).to_pylist() for c in ("lang", "source", "text"))):
            seen = Counter(text.translate(WORD_BYTES).split())
            times[lang, source].update(seen)
            documents[lang, source].update(seen.keys())
        for (lang, source), words in times.items():
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(words)), "source": pa.repeat(source, len(words)),
                "term": pa.array(words, pa.binary()), "times": pa.array(words.values(), pa.int64()),
                "documents": pa.array(map(documents[lang, source].__getitem__, words), pa.int64())})


def _share(times: Column, total: Column, kept: Column, smooth: int) -> Column:
    """One more than the share of a word per billion, smoothed and rounded down, in exact arithmetic."""
    wide = lambda c: c.cast("decimal(28,0)")
    return F.call_function("div", wide(times + smooth) * BILLION, wide(total + smooth * kept)) + 1


def _compare_sources(words: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of all pairs of sources over the words of one block.

    ``sources`` has the share of an absent word (``base``) of every source; ``words`` the others.
    """
    sources = sources.reset_index(drop=True)
    column = pd.Series(sources.index, sources["source"])
    row, terms = pd.factorize(words["term"])
    shares = np.repeat(sources["base"].to_numpy(np.int64)[None, :], len(terms), axis=0)
    shares[row, column[words["source"]].to_numpy(np.int64)] = words["share"].to_numpy(np.int64)
    names = sources["source"].to_numpy(object)
    out = [pd.DataFrame({"lang": sources["lang"], "source": names[i], "item": names,
                         "value": np.abs(shares - shares[:, i:i + 1]).sum(axis=0)}).drop(index=i) for i in range(len(names))]
    return pd.concat(out)


def source_divergence(spark: SparkSession, docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text", least_documents: int = 30, smooth: int = 5, top: int = 50) -> DataFrame:
    """How far the sources of each language are apart, and the words that set each source off.

    Only words in at least ``least_documents`` documents of a language count. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1 per source and part, greatest value
    first, ties by item):

    * part ``pair``: ``item`` is another source of the language, ``value`` the summed difference of all
      word shares (0 if the language keeps no word); all other sources are listed.
    * part ``term``: ``item`` is a word more frequent in the source than in its language, ``value`` the
      difference of both shares; the ``top`` first are listed.

    Null texts, languages and sources count as empty text. Repeated rows count each time, and an empty
    table gives an empty result. Other columns are not read.
    """
    part = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    found = part.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count_words, "lang string, source string, term binary, times long, documents long")
    counts = store(spark, found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("times").alias("times"), F.sum("documents").alias("documents")), "word-counts")
    words = counts.groupBy("lang", "term").agg(F.sum("times").alias("lang_times"), F.sum("documents").alias(
        "documents")).where(F.col("documents") >= least_documents).drop("documents")
    kept = store(spark, counts.drop("documents").join(words, ["lang", "term"]), "kept-words")

    totals = kept.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    languages = words.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_times").alias("lang_total"))
    groups = store(spark, part.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        languages, "lang", "left").na.fill(0, ["total", "kept", "lang_total"]), "source-totals")
    placed = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("times"), F.col("total"), F.col("kept"), smooth))

    usual = _share(F.col("lang_times"), F.col("lang_total"), F.col("kept"), smooth)
    terms = placed.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          (F.col("share") - usual).alias("value")).where("value > 0")

    blocks = F.greatest(F.ceil(F.col("kept") / BLOCK), F.lit(1))
    base = F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.col("kept"), smooth)).otherwise(0)
    sources = groups.select("lang", "source", base.alias("base"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    dealt = placed.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    sums = dealt.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(
        _compare_sources, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all ``documents`` and the words that set them off."""
    return source_divergence(spark, spark.read.parquet(f"{folder}/documents.parquet"))

#: The result of ``document_divergence`` in plain SQL over a view ``documents``.
DOCUMENT_DIVERGENCE_SQL = r"""
with docs as (select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source, coalesce(text, '') as text from documents),
found as (select doc_id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as term from docs),
kept as (select lang, term, count(*) as n from found group by all having count(distinct doc_id) >= 30),
sources as (select distinct lang, source from docs),
counts as (select lang, source, term, count(*) as n from found group by all),
filled as (select s.lang, s.source, k.term, coalesce(c.n, 0) as n, k.n as lang_n
  from sources s join kept k using (lang) left join counts c on (c.lang, c.source, c.term) = (s.lang, s.source, k.term)),
shares as (select *, 1 + 1000000000 * (n + 5) // (sum(n) over (partition by lang, source) + 5 * count(*) over (partition by lang, source)) as p,
  1 + 1000000000 * (lang_n + 5) // (sum(lang_n) over (partition by lang, source) + 5 * count(*) over (partition by lang, source)) as q from filled),
parts as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(v.value, 0) as value
  from sources a join sources b on a.lang = b.lang and a.source <> b.source
  left join (select x.lang, x.source, y.source as item, sum(abs(x.p - y.p)) as value
    from shares x join shares y on x.lang = y.lang and x.term = y.term group by all) v
    on (v.lang, v.source, v.item) = (a.lang, a.source, b.source)
  union all select lang, source, 'term', term, p - q from shares where n > 0 and p > q)
select lang, source, part, item, value::bigint as value,
  row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from parts qualify part = 'pair' or rank <= 50
"""
