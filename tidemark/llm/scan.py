"""Word and line boundaries, hashes and counts over whole Arrow text columns.

Texts are scanned as UTF-8 bytes laid end to end, a bounded number of bytes at a time, so that
one NumPy pass serves many documents and memory does not follow the size of an Arrow batch.
A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Hashes have 64 bits and depend on content alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACES = b"\t\n\v\f\r "

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(chars: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


IS_SPACE = byte_table(SPACES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(silent: bytes, fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(silent)] = 0
    return values


WORD_BYTES = _byte_values(SPACES, fold_case=False)
FOLDED_WORD_BYTES = _byte_values(SPACES, fold_case=True)
LINE_BYTES = _byte_values(b"\n", fold_case=False)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions below ``n``."""
    if len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


@dataclass
class Chunk:
    """Consecutive texts of a column: their bytes, and where each text begins and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, flags: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Sum per-byte flags over each text, or between the positions ``at``."""
        return between(flags, self.bounds if at is None else at)

    def word_starts(self) -> np.ndarray:
        inside = ~IS_SPACE[self.data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        first = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        starts[first] = inside[first]
        return np.flatnonzero(starts)

    def line_starts(self) -> np.ndarray:
        """Where lines begin; an empty text has none here."""
        starts = np.zeros(len(self.data) + 1, bool)
        starts[1:] = self.data == 10
        after_last = self.bounds[1:]
        starts[after_last] = False  # an empty last line holds no word and is left out
        starts[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        return np.flatnonzero(starts)

    def hashes(self, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Hash the bytes from each start to the next; bytes of value 0 do not count."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        power, inverse = _powers(len(self.data))
        terms = values[self.data]
        terms *= power[: len(terms)]
        return mix(np.add.reduceat(terms, starts) * inverse[starts])

    def owner(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of each start, and the index of each text's first start (one more at the end)."""
        first = np.searchsorted(starts, self.bounds)
        return np.repeat(np.arange(len(self)), np.diff(first)), first


def between(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each position in ``at`` to the next."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[at])


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a text column into chunks of about ``limit`` bytes; a longer text is one chunk."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield Chunk(data[offsets[begin]: offsets[end]], offsets[begin: end + 1] - offsets[begin])
        begin = end


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    member = later.copy()
    member[order[:-1]] |= same
    return member, later
