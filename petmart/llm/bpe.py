"""Byte-level BPE by longest matches and backtracking, in time linear in the text.

Instead of merging pairs again and again, the encoder takes the longest token
at each position and steps back whenever two neighbours could not both survive
merging. Whether two tokens can stand side by side depends on these two alone,
so the answers are kept. The result is exactly that of the merges.

An Aho-Corasick automaton finds the tokens. It holds text, not bytes, so every
byte stands as the Latin-1 character of the same number.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from petmart.llm.tasks import Known, add_columns

# the split pattern that belongs to the public 50k byte-level vocabularies
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS_KEPT = 1 << 18
PIECES_KEPT = 1 << 18


def read_ranks(path: str) -> bytes:
    """The contents of a ``.tiktoken`` rank file, read where the job is started."""
    with open(path, "rb") as f:
        return f.read()


class BytePairEncoder:
    """Encodes single pieces of split text; ``ranks`` holds lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.ids = {token.decode("latin-1"): i for i, token in self.tokens.items()}
        self.sizes = {i: len(token) for i, token in self.tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, (i, len(text) - 1))
        self.automaton.make_automaton()
        self.shorter = {i: s for text, i in self.ids.items() if (s := self._longest_prefix(text)) is not None}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for i in sorted(self.tokens):
            self._learn_merge(i)
        self.fit = Known(lambda pair: self._fit(*pair), PAIRS_KEPT)

    def _longest_prefix(self, text: str) -> int | None:
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)

    def _learn_merge(self, token: int) -> None:
        """Find the two tokens whose merge makes ``token``: the only split that earlier merges leave apart."""
        text, left = self.tokens[token].decode("latin-1"), self.shorter.get(token)
        while left is not None:
            right = self.ids.get(text[self.sizes[left]:])
            if right is not None and max(left, right) < token and self._fit(left, right):
                self.halves[token], self.merges[left, right] = (left, right), token
                return
            left = self.shorter.get(left)

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens in place.

        Takes the merges at the border back, latest first. The tokens that then
        meet must not have a merge that would have come earlier.
        """
        before = len(self.tokens) + 1
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if left in self.halves and (left > right or right not in self.halves):
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                before, right = right + 1, self.halves[right][0]  # of equal merges the left one comes first
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self.ids:
            return [self.ids[text]]
        size, sizes, fit, shorter = len(text), self.sizes, self.fit, self.shorter
        longest = [0] * (size + 1)
        for end, (token, before) in self.automaton.iter(text):
            longest[end - before] = token  # longer matches end later
        closed, out, at, token = set(), [], 0, longest[0]
        while at < size:
            end = at + sizes[token]
            if end not in closed and (not out or fit[out[-1], token]):
                out.append(token)
                at, token = end, longest[end]
            elif token in shorter:
                token = shorter[token]
            else:
                closed.add(at)
                token = out.pop()
                at -= sizes[token]
        return out


@lru_cache(1)
def encoder(ranks: bytes) -> BytePairEncoder:
    """The encoder of a rank file; built once in each Python worker."""
    return BytePairEncoder(ranks)


@lru_cache(1)
def text_encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[bytes], bytes]:
    """A function from a text's UTF-8 bytes to its token ids as little-endian unsigned 32-bit integers.

    Tasks of one Python worker share the encoder and the pieces it knows.
    """
    bpe, split = encoder(ranks), regex.compile(pattern).findall

    def encode(piece: str) -> bytes:
        ids = bpe.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    pieces = Known(encode, PIECES_KEPT)
    return lambda text: b"".join(map(pieces.__getitem__, split(text.decode("utf-8", "replace"))))


def encode_texts(df: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``df`` with ``token_ids``: ids as little-endian unsigned 32-bit integers, without special tokens.

    A NULL or empty text has no ids. An input column ``token_ids`` is replaced.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # one vocabulary file

    def start():
        encode = text_encoder(ranks.value, pattern)
        return lambda text: (encode(text),)

    return add_columns(df, text_col, start, "token_ids binary")


def decode_ids(df: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``: the bytes that its token ids stand for, in place of the ids."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def start():
        token = encoder(ranks.value).tokens.__getitem__
        return lambda ids: (b"".join(map(token, np.frombuffer(ids, "<u4").tolist())),)

    return add_columns(df, ids_col, start, "decoded binary").drop(ids_col)
