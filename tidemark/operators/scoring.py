"""Distributed batch inference of article sentiment with a pluggable text classifier.

A scorer factory is called once per Python worker (and cached there); the scorer receives a
batch of texts and returns a label ('positive', 'negative', 'neutral') and that label's
probability per text. Batches arrive through ``mapInPandas`` as Arrow record batches, so only
the id and the text cross to Python. Texts are truncated to the scorer's input limit, never
rejected, and blank texts are filtered out before inference.

The default scorer is a small finance lexicon, usable offline. It is a stand-in with the same
interface as a transformer classifier (for example a FinBERT pipeline wrapped to return
``(labels, scores)``), not an equivalent of one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("model", T.StringType()),
])

# Word stems that signal good or bad news for a listed company (lower case).
POSITIVE_WORDS = (
    "beat", "beats", "boost", "bullish", "buyback", "dividend", "expand", "expansion", "gain", "gains",
    "growth", "grow", "grows", "high", "higher", "improve", "improved", "outperform", "profit", "profits",
    "rally", "record", "recovery", "rise", "rises", "rising", "strong", "stronger", "surge", "surges",
    "up", "upgrade", "upgraded", "win", "wins",
)
NEGATIVE_WORDS = (
    "bearish", "cut", "cuts", "decline", "declines", "default", "delay", "down", "downgrade", "downgraded",
    "drop", "drops", "fall", "falls", "fine", "fraud", "lawsuit", "loss", "losses", "low", "lower", "miss",
    "misses", "penalty", "plunge", "probe", "slump", "slumps", "weak", "weaker", "warning",
)


class LexiconScorer:
    """Counts positive and negative finance words; confidence grows with their difference."""

    name = "lexicon-1"

    def __init__(self):
        self._pos = frozenset(POSITIVE_WORDS)
        self._neg = frozenset(NEGATIVE_WORDS)
        self._token = re.compile(r"[a-z]+")

    def __call__(self, texts: list[str]) -> tuple[list[str], list[float]]:
        labels, confs = [], []
        for text in texts:
            words = self._token.findall(text.lower())
            s = sum(w in self._pos for w in words) - sum(w in self._neg for w in words)
            labels.append("positive" if s > 0 else "negative" if s < 0 else "neutral")
            confs.append((1.0 + abs(s)) / (3.0 + abs(s)))
        return labels, confs


def lexicon_scorer() -> LexiconScorer:
    return LexiconScorer()


_WORKER_CACHE: dict = {}


def _scorer_for(factory: Callable, call: str):
    """The scorer of one call, built once per Python worker; a worker keeps the latest only."""
    if call not in _WORKER_CACHE:
        _WORKER_CACHE.clear()
        _WORKER_CACHE[call] = factory()
    return _WORKER_CACHE[call]


def score_texts(df: DataFrame, factory: Callable = lexicon_scorer, text_col: str = "full_text",
                batch_rows: int = 32) -> DataFrame:
    """Score ``(article_id, text)`` rows in Arrow batches with the scorer built by ``factory``.

    A scorer with an input limit names it as ``max_chars``; others get the whole text.
    """
    call = uuid.uuid4().hex

    def run(batches):
        scorer = _scorer_for(factory, call)
        limit = int(getattr(scorer, "max_chars", 0) or 0)
        name = str(getattr(scorer, "name", "custom"))
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                chunk = pdf.iloc[start:start + batch_rows]
                texts = [t[:limit] if limit else t for t in chunk[text_col].astype(str).tolist()]
                labels, confs = scorer(texts)
                yield pd.DataFrame({"article_id": chunk["article_id"].to_numpy(), "label": labels,
                                    "confidence": confs, "model": name})

    return df.select("article_id", text_col).mapInPandas(run, SCORE_SCHEMA)


def score_news_articles(clean_articles: DataFrame, factory: Callable = lexicon_scorer) -> DataFrame:
    """One score per non-blank clean article, blank texts skipped before inference."""
    return score_texts(clean_articles.filter(~F.col("is_blank")), factory)
