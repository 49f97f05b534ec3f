"""Byte-pair encoding by longest matches with backtracking, and decoding.

Merging byte pairs by rank gives the one sequence of tokens in which every two neighbours are
compatible: encoding their joined bytes yields the same two tokens. So tokens can be taken from
the left, longest match first, as long as each is compatible with the one before; where none is,
the last token gives way to its next shorter prefix. Positions from which no way led on are
remembered, which keeps the work linear. An Aho-Corasick automaton over the vocabulary, with bytes
written as Latin-1 characters, finds the longest matches, and pairs once judged are remembered.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.chunks import ChunkCache, Remembered
from tidemark.llm.ranks import SPLIT_PATTERN, read_ranks


class BytePairs:
    """Encoder and decoder for a vocabulary of ``ranks`` (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern)
        self.token = dict(zip(ranks.values(), ranks))
        self.decimal = {i: str(i) for i in self.token}
        self.rank = {t.decode("latin-1"): r for t, r in ranks.items()}
        self.longest = ahocorasick.Automaton()
        for text in self.rank:
            self.longest.add_word(text, text)
        self.longest.make_automaton()
        self.shorter = {text: self._longest_prefix(text[:-1]) for text in self.rank}
        self.fits = Remembered(lambda pair: self._compatible(*pair))
        self.edges = Remembered(self._edges)
        self.pieces = Remembered(self._encode_piece)
        self.chunks = ChunkCache(lambda text: tuple(i for p in self.split.findall(text) for i in self.pieces[p]))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; special tokens in it are ordinary text, null is empty."""
        return list(chain.from_iterable(self.chunks.parts(text or "")))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        text = piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if text in self.rank:
            return (self.rank[text],)
        found = [t for _, t in self.longest.iter_long(text)]
        for i, pair in enumerate(zip(found, found[1:]), 1):
            if not self.fits[pair]:
                found = self._backtrack(text, found[:i], found[i])
                break
        return tuple([self.rank[t] for t in found])

    def _backtrack(self, text: str, found: list[str], token: str) -> list[str]:
        """Tokens of ``text``, of which ``found`` are compatible and ``token`` is the next to try."""
        shorter, fits, longest = self.shorter, self.fits, self.longest.iter_long
        found, dead = ["", *found], set()  # the empty token stands for the start of the text
        last, at, end = found[-1], sum(map(len, found)), len(text)
        while True:
            while token and (not fits[last, token] or at + len(token) in dead):
                token = shorter[token]
            if token:
                found.append(token)
                last, at = token, at + len(token)
                if at == end:
                    return found[1:]
                token = next(longest(text, at))[1]
            else:
                dead.add(at)
                at -= len(last)
                token = shorter[found.pop()]
                last = found[-1]

    def _longest_prefix(self, text: str) -> str:
        while text and text not in self.rank:
            text = text[:-1]
        return text

    def _merged(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge makes ``token`` last; none for a single byte."""
        parts, limit = list(token), self.rank[token]
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, limit) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least >= limit:
                return None
            i = ranks.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edges(self, key: tuple[str, bool]) -> list[tuple[str, float]]:
        """Tokens that stand at one edge of a token while it is merged, and the rank that ends each."""
        token, right = key
        edge, ends = [], float("inf")
        while token:
            edge.append((token, ends))
            merged = self._merged(token)
            ends = self.rank[token]
            token = merged[right] if merged else ""
        return edge

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border between two neighbours.

        A crossing merge happens if its rank comes up while both its parts stand at the border;
        of equal ranks, the leftmost pair is merged first.
        """
        if not left:
            return True
        for a, a_ends in self.edges[left, True]:
            for b, b_ends in self.edges[right, False]:
                rank = self.rank.get(a + b)
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True


@cache
def byte_pairs(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def encode_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, by the rank file at ``ranks``."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(byte_pairs(ranks).encode, na_action=None)

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col).cast("string")).alias("ids"))


def round_trips(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of each text's ids and of the bytes they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256``. Null and empty texts have no ids. Repeated rows give repeated results.
    """
    part = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = byte_pairs(ranks)
        for b in batches:
            out = []
            for text in b["text"]:
                ids = coder.encode(text)
                out.append((len(ids), hashlib.sha256(",".join(map(coder.decimal.__getitem__, ids)).encode()).hexdigest(),
                            hashlib.sha256(coder.decode(ids)).hexdigest()))
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), pd.DataFrame(
                out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])], axis=1)

    return part.mapInPandas(run, T.StructType([
        part.schema["doc_id"], T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType())]))


def document_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents`` with the multilingual vocabulary."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"), path)
