"""Byte-pair vocabularies in rank files and the pattern that splits texts before merging."""

from __future__ import annotations

import base64
import re

#: Contractions, words, numbers and other characters, each with an optional space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pattern for texts without ``SPACE_RUN``; having no look-ahead, it is matched faster.
SINGLE_SPACE_PATTERN = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
SPACE_RUN = re.compile(r"\s\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
