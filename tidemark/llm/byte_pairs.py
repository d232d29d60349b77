"""Encode texts by a file of byte-pair ranks, find where tokens lie in a text, and decode them.

A rank file lists byte strings in the order in which they were merged. The tokenizers library
merges characters, so every byte stands for one visible character of its byte-level alphabet, and
a token may be merged from any two parts that are tokens themselves. Ids then equal those of the
library that rank files are made for. Each distinct piece of a text is merged once for each task.

Ids travel as little-endian unsigned 32-bit integers in a binary column. Decoding turns tokens
back to bytes before it turns bytes to characters, so a character that is split between tokens
comes back whole.

Every function returns a column expression, so a result takes whatever name the caller gives it.
Null and empty texts have no tokens. Repeated rows are encoded alike, and a text may have any length.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.encoding import PIECES

REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The id of each token of a rank file, whose lines hold a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges(ranks: dict[bytes, int]) -> Iterator[tuple[bytes, bytes]]:
    """Every pair of tokens that joins to a token, by the rank of the joined one."""
    for token in sorted(ranks, key=ranks.__getitem__):
        for cut in range(1, len(token)):
            if token[:cut] in ranks and token[cut:] in ranks:
                yield token[:cut], token[cut:]


class BytePairs:
    """The token ids of pieces of text, and the bytes of token ids."""

    def __init__(self, path: str):
        from tokenizers import models, normalizers

        ranks = read_ranks(path)
        self._visible = normalizers.ByteLevel().normalize_str
        shown = {bytes([b]): c for b, c in enumerate(byte_characters())}
        named = {token: "".join(shown[token[i: i + 1]] for i in range(len(token))) for token in ranks}
        self._model = models.BPE(vocab={named[t]: rank for t, rank in ranks.items()},
                                 merges=[(named[a], named[b]) for a, b in merges(ranks)], ignore_merges=True)
        self._find = regex.compile(PIECES).findall
        self._known: dict[str, bytes] = {}
        self.token = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token

    def ids(self, text: str) -> bytes:
        """The ids of a whole text; each match of the split pattern is merged by itself."""
        known, pieces = self._known, self._find(text)
        for piece in set(pieces).difference(known):
            found = self._model.tokenize(self._visible(piece))
            known[piece] = np.array([token.id for token in found], "<u4").tobytes()
        joined = b"".join(map(known.__getitem__, pieces))
        if len(known) > REMEMBERED:
            known.clear()
        return joined

    def tokens(self, ids: bytes) -> list[bytes]:
        return list(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def spans(self, ids: bytes) -> np.ndarray:
        """First character of each token, and the one after its last; a split one belongs to all its tokens."""
        tokens = self.tokens(ids)
        data = np.frombuffer(b"".join(tokens), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return np.stack([character[starts], character[ends - 1] + 1], 1) if len(tokens) else np.zeros((0, 2), np.int64)


def byte_characters() -> list[str]:
    """The visible character of each byte: printable Latin-1 stands for itself, others follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


@lru_cache(maxsize=1)
def _pairs(path: str) -> BytePairs:
    return BytePairs(path)  # kept between the tasks of a worker


def _each(values: pa.Array, make: Callable, kind: pa.DataType) -> pa.Array:
    """Apply ``make`` to values one at a time, without a Python copy of the whole batch."""
    return pa.array((make(v.as_py()) for v in values), kind, size=len(values))


def encode(text: Column | str, ranks: str) -> Column:
    """The token ids of whole texts, as binary; ``ranks`` is a rank file that every executor can read."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _pairs(ranks)
        for texts in batches:
            yield _each(pc.fill_null(texts, ""), pairs.ids, pa.binary())

    return run(text)


def decode(ids: Column | str, ranks: str) -> Column:
    """The bytes of token ids; cast them to string for text. Null ids decode to nothing."""

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _pairs(ranks)
        for coded in batches:
            yield _each(pc.fill_null(coded, b""), lambda i: b"".join(pairs.tokens(i)), pa.binary())

    return run(ids)


def offsets(ids: Column | str, ranks: str) -> Column:
    """Where each token lies in its text, as an array of structs (start, end) of character positions."""

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _pairs(ranks)
        for coded in batches:
            found = [pairs.spans(i.as_py()) for i in pc.fill_null(coded, b"")]
            flat = np.concatenate([np.zeros((0, 2), np.int64), *found])
            sizes = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(sizes, pa.StructArray.from_arrays([flat[:, 0], flat[:, 1]], ["start", "end"]))

    return run(ids)
