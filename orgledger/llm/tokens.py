"""Token ids of texts from a byte-level vocabulary."""

from __future__ import annotations

import base64
import re
from collections.abc import Mapping

import tiktoken

#: How the vocabulary's makers split texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two white-space characters in a row; without the look-ahead it is faster.
SINGLE_SPACES = r"""'(?:[stmd]|re|ve|ll)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s"""
RUN = re.compile(r"\s\s")


class TextEncoder:
    """Encodes texts with a file of base64 tokens and ranks.

    ``special`` names strings that are one id wherever they occur in a text.
    """

    def __init__(self, path: str, special: Mapping[str, int] | None = None):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._any, self._single = (tiktoken.Encoding(p, pat_str=p, mergeable_ranks=ranks, special_tokens=dict(special or {})) for p in (SPLIT, SINGLE_SPACES))

    def encode(self, text: str) -> list[int]:
        return (self._any if RUN.search(text) else self._single).encode(text, allowed_special="all")
