"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest entry.

Components are whole numbers of 1/``SCALE``, and all arithmetic is on whole numbers, so codes do not
depend on the order in which rows are summed. Each part position has a codebook of its own, fitted
by Lloyd's rounds over all vectors: assign every part, then move every entry to the mean of its parts.

Only entries that moved are active. A part whose entry stayed where it was keeps its exact distance
and is compared with active entries alone; the others lost to that entry before and still do. All
other parts are compared with every entry. Ties go to the lower number in either case.

Vectors that are null or hold a null or non-finite component take no part, nor do those of another
length than most. Codebooks start from the vectors of the smallest ids; with fewer vectors than
entries there are fewer entries. Rows that repeat an id are coded each. No vectors, no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import cut_lineage

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to the entries of a codebook."""
    largest = max(np.abs(rows).max(initial=0), np.abs(book).max(initial=0))
    # Floating point holds whole numbers below 2**53 exactly; beyond, Python's integers do.
    number = np.float64 if rows.shape[1] * 4 * int(largest) ** 2 < 1 << 53 else object
    rows, book = rows.astype(number), book.astype(number)
    return ((rows * rows).sum(1)[:, None] - 2 * (rows @ book.T) + (book * book).sum(1)).astype(np.int64)


def assign(rows: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray,
           distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry and its distance, given those from before some entries moved."""
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    if lost.any():
        found = distances(rows[lost], book)
        code[lost] = best = found.argmin(1)
        distance[lost] = found[np.arange(len(best)), best]
    active = np.flatnonzero(moved)
    kept = np.flatnonzero(~lost)
    if len(active) and len(kept):
        found = distances(rows[kept], book[active])
        best = found.argmin(1)
        nearest, entry = found[np.arange(len(best)), best], active[best]
        better = (nearest < distance[kept]) | (nearest == distance[kept]) & (entry < code[kept])
        code[kept[better]], distance[kept[better]] = entry[better], nearest[better]
    return code, distance


def _matrix(column: pa.Array, kind: str, n: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(n, -1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _schema(rows: DataFrame, more: str) -> T.StructType:
    return T.StructType([rows.schema["row"], *T.StructType.fromDDL(more)])


def _levels(usable: DataFrame) -> DataFrame:
    """Vectors as whole numbers, in no entry yet."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, values = batch.num_rows, batch.column(1).flatten().to_numpy(zero_copy_only=False)
            levels = np.floor(values.astype(np.float64) * SCALE)
            if (np.abs(levels) >= 1 << 31).any():
                raise ValueError(f"vector components must be below {(1 << 31) // SCALE} in size")
            yield pa.RecordBatch.from_arrays([batch.column(0), _binary(levels.astype("<i4").reshape(n, -1))], ["row", "levels"])

    return usable.mapInArrow(scale, _schema(usable, "levels binary"))


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            levels = _matrix(batch.column("levels"), "<i4", n).reshape(n, parts, width).astype(np.int64)
            code, distance = np.zeros((n, parts), np.uint8), np.zeros((n, parts), np.int64)
            if "code" in batch.schema.names:
                code[:], distance[:] = _matrix(batch.column("code"), "u1", n), _matrix(batch.column("distances"), "<i8", n)
            for p in range(parts):
                code[:, p], distance[:, p] = assign(levels[:, p], books[p], moved[p], code[:, p], distance[:, p])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("levels"), _binary(code), _binary(distance), pa.array(distance.sum(1))],
                ["row", "levels", "code", "distances", "error"])

    return state.mapInArrow(run, _schema(state, "levels binary, code binary, distances binary, error long"))


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every entry moved to the rounded-down mean of its parts; tasks send sums only."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            n = batch.num_rows
            levels, code = _matrix(batch.column(0), "<i4", n).reshape(n, parts, width), _matrix(batch.column(1), "u1", n)
            for p in range(parts):
                counts[p] += np.bincount(code[:, p], minlength=entries)
                for e in np.unique(code[:, p]):
                    sums[p, e] += levels[code[:, p] == e, p].sum(0, dtype=np.int64)
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": pa.array(p, pa.int32()), "entry": pa.array(e, pa.int32()),
                                          "n": counts[p, e], "sums": pa.array(list(sums[p, e]), pa.list_(pa.int64()))})

    totals = state.select("levels", "code").mapInArrow(add, "part int, entry int, n long, sums array<long>") \
        .groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)])
    books = books.copy()
    for part, entry, n, *sums in totals.collect():  # one row for each entry
        books[part, entry] = [s // n for s in sums]
    return books


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks by part, entry and position.

    Returned columns: ``row``, a struct of all input columns but the vector; ``code``, binary with a
    byte for each part; ``error``, the squared distance to what the code stands for, in squared levels.
    """
    fine = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = vectors.where(fine).select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector]).alias("row"),
                                        F.col(vector).alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    state = _levels(usable.where(F.size("vector") == size))
    first = state.orderBy(F.col(f"row.`{vec_id}`").asc_nulls_last(), "levels").select("levels").limit(entries).collect()
    start = np.array([np.frombuffer(r.levels, "<i4") for r in first], np.int64)
    books = np.ascontiguousarray(start.reshape(len(first), parts, size // parts).transpose(1, 0, 2))
    moved, held = np.ones(books.shape[:2], bool), []
    for turn in range(rounds + 1):
        # Kept on the executors; a lost one computes its rows again from the vectors.
        state = _assigned(state, books, moved).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(state)
        if turn < rounds:
            means = _means(state, books)
            moved, books = (means != books).any(2), means
            if not moved.any():
                break
        if turn:
            held.pop(0).unpersist()
    codes = cut_lineage(state.select("row", "code", "error"))
    for old in held:
        old.unpersist()
    return codes, books
