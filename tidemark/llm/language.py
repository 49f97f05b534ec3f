"""Language identification by word frequencies with a fall-back to character n-grams.

Per language the model holds log frequencies of words and of character n-grams of each length. A
word that training has seen scores by its own frequency; an unseen word scores by its longest
n-grams of which at least one is known, then by shorter ones. The language with the greatest mean
score over all words of the text wins.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.rows import free_name

UNDETERMINED = "und"
_WORD = regex.compile(r"\p{L}+")
_TOGETHER = 1000  # texts whose distinct words are scored at once


def words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORD.findall((text or "").lower())


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


class Profiles:
    """Log frequencies of words and n-grams per language, from ``{language: {word: count}}``."""

    def __init__(self, counts: dict[str, dict[str, int]], longest: int = 5):
        self.languages = sorted(counts)
        self.longest = longest
        column = {lang: i for i, lang in enumerate(self.languages)}
        tables: list[dict[str, np.ndarray]] = [{} for _ in range(longest + 1)]  # at 0 the words
        for lang, seen in counts.items():
            for word, n in seen.items():
                for size in range(longest + 1):
                    for key in [word] if size == 0 else _grams(word, size):
                        row = tables[size].get(key)
                        if row is None:
                            row = tables[size][key] = np.zeros(len(column))
                        row[column[lang]] += n
        self.index, self.scores = [], []
        for table in tables:
            rows = np.array(list(table.values())).reshape(len(table), len(column))
            self.index.append({k: i for i, k in enumerate(table)})
            self.scores.append((np.log(rows + 0.5) - np.log(rows.sum(axis=0) + 0.5 * (len(rows) + 1))).astype(np.float32))

    def word_scores(self, found: list[str]) -> np.ndarray:
        """Score of each word in each language; zeros for words without any known n-gram."""
        index = np.fromiter((self.index[0].get(w, -1) for w in found), np.int64, len(found))
        out = np.zeros((len(found), len(self.languages)), np.float32)
        out[index >= 0] = self.scores[0][index[index >= 0]]
        unseen = np.flatnonzero(index < 0)
        for n in range(self.longest, 0, -1):
            get = self.index[n].get
            padded = [f" {found[i]} " for i in unseen]
            sizes = np.array([max(0, len(p) - n + 1) for p in padded], np.int64)
            grams = np.array([get(p[i:i + n], -1) for p in padded for i in range(len(p) - n + 1)], np.int64)
            word = np.repeat(np.arange(len(unseen)), sizes)[grams >= 0]
            grams = grams[grams >= 0]
            times = np.bincount(word, minlength=len(unseen))
            for lang in range(len(self.languages)):
                total = np.bincount(word, self.scores[n][grams, lang], len(unseen))
                out[unseen, lang] = np.divide(total, times, out=np.zeros(len(unseen)), where=times > 0)
            unseen = unseen[times == 0]
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str | None, float]]:
        """Language and score (0 to 1) of each text; ``und`` without letters, null if no language was learned."""
        out: list[tuple[str | None, float]] = []
        for first in range(0, len(texts), _TOGETHER):
            found = [words(t) for t in texts[first:first + _TOGETHER]]
            row = {w: i for i, w in enumerate(set(chain.from_iterable(found)))}
            table = self.word_scores(list(row)).astype(np.float64) if self.languages else None
            for text_words in found:
                if not text_words:
                    out.append((UNDETERMINED, 0.0))
                elif table is None:
                    out.append((None, 0.0))
                else:
                    rows = np.fromiter(map(row.__getitem__, text_words), np.int64, len(text_words))
                    mean = table[rows].mean(axis=0)
                    best = int(mean.argmax())
                    out.append((self.languages[best], float(1 / np.exp(mean - mean[best]).sum())))
        return out


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_rows: int = 3000, least: int = 2) -> Profiles:
    """Learn ``Profiles`` from about ``sample_rows`` rows of each language.

    The rows are chosen by a hash of the identifier, the same ones each time, and a language with
    fewer rows gives all. That bound and ``least``, the number of times a word must occur in the
    sample, bound the model that is sent to the executors. Rows with a null language are left out.
    """
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"),
        (F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles({})
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen = Counter((lang, w) for lang, t in zip(b["lang"], b["text"]) for w in words(t))
            yield pd.DataFrame([(lang, w, n) for (lang, w), n in seen.items()], columns=["lang", "word", "n"])

    sample = rows.where(F.col("draw") < shares[F.col("lang")]).select("lang", "text")
    seen = (sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least)).toPandas()
    known = {lang: {} for lang in sizes}
    known.update({lang: dict(zip(g["word"], g["n"].astype(int))) for lang, g in seen.groupby("lang")})
    return Profiles(known)


def identify(docs: DataFrame, model: Profiles, text_col: str = "text", lang: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score, from the whole text and nothing else.

    Null texts and texts without a letter are ``und`` with score 0. Existing columns named as ``lang``
    and ``score`` say are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample; unpacked once per worker, not per task

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(sent.value.predict(list(texts)), columns=["lang", "score"])

    found = free_name(docs, "_found")
    guess = guess.asNondeterministic()  # or a filter on the language would make Spark judge every text again
    return docs.withColumn(found, guess(F.col(text_col).cast("string"))).withColumns(
        {lang: F.col(f"{found}.lang"), score: F.col(f"{found}.score")}).drop(found)


def keep_languages(docs: DataFrame, languages: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """``docs`` in the given ``languages`` (default: in any), with the language of each text in ``lang_col``.

    The labels in ``lang_col`` are what the languages are learned from; afterwards it holds the language
    found in the text itself, also for rows that had no label. Null texts and texts without a letter are in
    no language and are dropped. Without any label nothing can be learned: ``lang_col`` stays null then, and
    all texts with letters are kept unless ``languages`` are given. Repeated rows are judged alike.
    """
    found, score = free_name(docs, "_lang"), free_name(docs, "_score")
    judged = identify(docs, fit(docs, id_col, text_col, lang_col), text_col, found, score)
    wanted = F.col(found).isin(languages) if languages else ~F.col(found).eqNullSafe(F.lit(UNDETERMINED))
    return judged.where(wanted).withColumn(lang_col, F.col(found)).drop(found, score)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from three of four identifiers.

    ``held_out`` rows take no part in training, so their labels measure accuracy.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
