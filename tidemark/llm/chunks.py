"""Cutting texts where byte-level tokenizers always start a new token.

The usual split pattern of these tokenizers never carries a token over a single space: a space
between two other characters always starts a piece. Texts can therefore be encoded chunk by
chunk, and since words repeat, most chunks are found in a cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Remembered(dict):
    """Results of ``compute`` by argument; emptied when it holds ``limit`` of them."""

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: object) -> object:
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class ChunkCache:
    """Encodings of text chunks; ``encode`` turns a string into any value that can be concatenated."""

    def __init__(self, encode: Callable[[str], object]):
        self.encode = encode
        self.first = Remembered(encode)
        self.spaced = Remembered(lambda chunk: encode(" " + chunk))

    def parts(self, text: str) -> Iterable:
        """Encodings that make up ``text`` in order.

        Texts with a run of spaces, or one at either end, are encoded whole: such a run is split
        by what follows it.
        """
        chunks = text.split(" ")
        if len(chunks) > 1 and ("" in chunks):
            return [self.encode(text)]
        return [self.first[chunks[0]], *map(self.spaced.__getitem__, chunks[1:])] if text else []
