"""Find stretches of text that repeat the same words over and over, and keep one turn of each.

A run is a stretch of consecutive words in which words ``period`` apart are equal, of at least
``MIN_WORDS`` words and ``MIN_TURNS`` periods, and as long as it can be.

Seed and extend: in a run of period q, at least ``max(24 - q, 2q)`` consecutive words equal the
words q places on. Every run therefore repeats a gram of 16 words if q is at most 16, a gram of
32 words if q is at most 32, and so on. A gram no shorter than q recurs within its run after q words and
never sooner, so pairing each gram with its next occurrence in the document finds every run and
makes no more pairs than there are words. A pair is extended along its diagonal as far as the
words agree. A table holds how far each lag is covered, and pairs that it covers are skipped.

Null and empty texts, and texts without a word, have no run. Words are compared exactly. A text
may have any length. Repeated rows are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.scan import WORD_BYTES, chunks, mix, repeated

MIN_WORDS, MIN_TURNS = 24, 3
SEED = 16
RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _agreeing(words: np.ndarray, lag: int, at: int) -> int:
    """Where, from ``at`` on, a word first differs from the one ``lag`` places on."""
    block, last = 64, len(words) - lag
    while at < last:
        end = min(at + block, last)
        differs = words[at:end] != words[at + lag: end + lag]
        if differs.any():
            return at + int(differs.argmax())
        at, block = end, 2 * block
    return last


def _doubled(grams: np.ndarray, size: int) -> np.ndarray:
    """Number grams of twice the size, so that equal ones have equal numbers."""
    pairs = grams[:-size] * np.int64(len(grams) + 1) + grams[size:]
    return np.unique(pairs, return_inverse=True)[1]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of word numbers, by start, then period."""
    runs, grams, size, shortest = [], np.unique(words, return_inverse=True)[1], 1, 1
    while len(grams) > size:
        grams, size = _doubled(grams, size), 2 * size
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        if not len(again):
            break
        if size < SEED:
            continue
        at, lag = order[again], order[again + 1] - order[again]
        seeds = np.flatnonzero((lag >= shortest) & (lag <= size))
        seeds = seeds[np.argsort(at[seeds])]
        covered: dict[int, int] = {}
        for start, period in zip(at[seeds].tolist(), lag[seeds].tolist()):
            if start < covered.get(period, 0):
                continue
            # Seeds come in order, so the first of a run is where its diagonal begins.
            covered[period] = end = _agreeing(words, period, start + size)
            if end + period - start >= max(MIN_WORDS, MIN_TURNS * period):
                runs.append((start, end + period - start, period))
        shortest = size + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run has after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _suspects(texts: pa.Array) -> Iterator[bool]:
    """Whether a text repeats any gram of SEED words; equal hashes only nominate."""
    for chunk in chunks(texts):
        starts = chunk.word_starts()
        grams, (owner, first) = chunk.hashes(starts, WORD_BYTES), chunk.owner(starts)
        size = 1
        while size < SEED and len(grams) > size:
            grams, size = mix(grams[:-size] * np.uint64(3) + grams[size:]), 2 * size
        found = np.zeros(len(chunk), bool)
        if size == SEED:
            inside = np.flatnonzero(owner[: len(grams)] == owner[size - 1: size - 1 + len(grams)])
            own = owner[inside]
            found[own[repeated(grams[inside] ^ mix(own.astype(np.uint64)))[1]]] = True
        yield from found.tolist()


def periodic_runs(text: Column | str) -> Column:
    """A struct of each text's runs, and of its words with one turn of each run, parted by single spaces."""

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = pc.fill_null(texts.cast(pa.large_string()), "")
            runs, kept = [], []
            for value, suspect in zip(texts.cast(pa.large_binary()), _suspects(texts)):
                words = value.as_py().split()  # bytes are split at ASCII white space only
                found = []
                if suspect:
                    numbers: dict[bytes, int] = {}
                    found = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                kept.append(b" ".join(collapse(words, found) if found else words))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["runs", "collapsed"])

    return search(text)
