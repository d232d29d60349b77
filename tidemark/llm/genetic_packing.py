"""Pack documents into as few training sequences as possible with a grouping genetic algorithm.

Only documents longer than a sequence are cut: into full pieces, and a shorter first piece. Full
pieces are sequences of their own. All others are dealt by hash into blocks of about
``BLOCK_PIECES``, and each block is packed by itself on several islands.

A solution is a set of bins, not a string of numbers. Crossover puts whole well-filled bins of one
parent into the other, removes the bins that now hold a piece twice, and gives displaced pieces
the bin that they fit best. Mutation empties the least filled bins the same way. Between epochs
every island passes its best solution on to the next island of its block.

Null and empty texts are one end id long and packed like others. Repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import END_ID, TextEncoder
from tidemark.session import cut_lineage

SEQUENCE = 1024
BLOCK_PIECES = 2000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 8, 4
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Packing:
    """Bins of piece numbers, each with its free room."""

    def __init__(self, bins: list[list[int]], free: list[int]):
        self.bins, self.free = bins, free

    def fitness(self) -> tuple[int, int]:
        """Fewer bins are better; of as many, the one whose room is left in fewer places."""
        return -len(self.bins), sum(f * f for f in self.free)


def best_fit(bins: list[list[int]], free: list[int], pieces: list[int], sizes: list[int], room: int) -> Packing:
    """Put each piece, largest first, into the fullest bin that still takes it."""
    bins, free = [list(b) for b in bins], list(free)
    ranked = sorted((f, i) for i, f in enumerate(free) if f)
    for piece in sorted(pieces, key=lambda p: -sizes[p]):
        at = bisect_left(ranked, (sizes[piece], -1))
        if at < len(ranked):
            _, i = ranked.pop(at)
        else:
            i = len(bins)
            bins.append([])
            free.append(room)
        bins[i].append(piece)
        free[i] -= sizes[piece]
        if free[i]:
            insort(ranked, (free[i], i))
    return Packing(bins, free)


def _without(packing: Packing, gone: set[int]) -> tuple[list[list[int]], list[int]]:
    keep = [i for i in range(len(packing.bins)) if i not in gone]
    return [packing.bins[i] for i in keep], [packing.free[i] for i in keep]


def cross(one: Packing, other: Packing, sizes: list[int], room: int, rng: Random) -> Packing:
    """Inject well-filled bins of ``other`` into ``one`` and mend what they displace."""
    filled = [i for i, f in enumerate(other.free) if f <= room // 100]
    chosen = rng.sample(filled, min(len(filled), max(1, len(other.bins) // 10)))
    brought = {p for i in chosen for p in other.bins[i]}
    hit = {i for i, b in enumerate(one.bins) if not brought.isdisjoint(b)}
    displaced = [p for i in hit for p in one.bins[i] if p not in brought]
    bins, free = _without(one, hit)
    return best_fit(bins + [other.bins[i] for i in chosen], free + [other.free[i] for i in chosen],
                    displaced, sizes, room)


def mutate(packing: Packing, sizes: list[int], room: int, rng: Random) -> Packing:
    """Empty the least filled bins and a few random ones, and place their pieces anew."""
    ranked = sorted(range(len(packing.bins)), key=lambda i: -packing.free[i])
    gone = set(ranked[: max(1, len(ranked) // 50)]) | set(rng.sample(ranked, max(1, len(ranked) // 50)))
    bins, free = _without(packing, gone)
    return best_fit(bins, free, [p for i in gone for p in packing.bins[i]], sizes, room)


def evolve(sizes: list[int], settlers: list[Packing], room: int, rng: Random) -> Packing:
    """The best packing after some generations that start from the settlers and fresh solutions."""
    people = list(settlers) or [best_fit([], [], list(range(len(sizes))), sizes, room)]
    while len(people) < POPULATION:
        some = rng.sample(range(len(sizes)), len(sizes) // 3)
        early = best_fit([], [], some, sizes, room)
        rest = set(range(len(sizes))).difference(some)
        people.append(best_fit(early.bins, early.free, list(rest), sizes, room))
    least = -(-sum(sizes) // room)
    for _ in range(GENERATIONS):
        people.sort(key=Packing.fitness, reverse=True)
        if len(people[0].bins) <= least:
            break
        one, other = people[0], rng.choice(people[1:])
        people[-1] = cross(one, other, sizes, room, rng)
        people[-2] = mutate(rng.choice(people[:2]), sizes, room, rng)
    return max(people, key=Packing.fitness)


def _bin_of(packing: Packing, n: int) -> np.ndarray:
    found = np.zeros(n, np.int32)
    for i, b in enumerate(packing.bins):
        found[b] = i
    return found


def _packing(bin_of: np.ndarray, sizes: list[int], room: int) -> Packing:
    bins: list[list[int]] = [[] for _ in range(int(max(bin_of)) + 1)]
    for piece, i in enumerate(bin_of):
        bins[i].append(piece)
    return Packing(bins, [room - sum(sizes[p] for p in b) for b in bins])


def cut_pieces(documents: DataFrame, vocabulary: str, room: int = SEQUENCE, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Encode every whole text and describe its pieces; the ids themselves stay in the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(vocabulary), np.array([END_ID], np.uint32)
        for batch in batches:
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end]).astype("<u4")
                bounds = [0, *range(len(ids) % room or min(room, len(ids)), len(ids) + 1, room)]
                rows += [(name, k, a, b - a, zlib.crc32(ids[a:b].data))
                         for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, PIECE)


def pack(documents: DataFrame, vocabulary: str, room: int = SEQUENCE, seed: int = 5) -> DataFrame:
    """One row for each piece, with its ``sequence_id`` and its ``offset`` in that sequence."""
    pieces = cut_lineage(cut_pieces(documents, vocabulary, room))
    # Full pieces number their sequences below zero, blocks from zero up.
    full = pieces.where(F.col("length") == room) \
        .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    loose = pieces.where(F.col("length") < room)
    blocks = max(1, round(loose.count() / BLOCK_PIECES))
    spread = F.pmod(F.xxhash64("doc_id", "length", F.monotonically_increasing_id()), F.lit(blocks))
    items = cut_lineage(loose.withColumn("block", spread).groupBy("block")
                        .agg(F.collect_list(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("items")))

    @F.pandas_udf("bin_of array<int>, n_bins int, waste long")
    def settle(block: pd.Series, island: pd.Series, sizes: pd.Series, own: pd.Series, guest: pd.Series) -> pd.DataFrame:
        rows = []
        for b, k, lengths, *elites in zip(block, island, sizes, own, guest):
            lengths = [int(x) for x in lengths]
            settlers = [_packing(e, lengths, room) for e in elites if e is not None]
            best = evolve(lengths, settlers, room, Random(f"{seed}-{b}-{k}-{len(settlers)}"))
            rows.append((_bin_of(best, len(lengths)), len(best.bins), -best.fitness()[1]))
        return pd.DataFrame(rows, columns=["bin_of", "n_bins", "waste"])

    nobody = F.lit(None).cast("array<int>")
    islands = items.select("block", F.col("items.length").alias("sizes"),
                           F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")) \
        .withColumn("own", nobody).withColumn("guest", nobody).repartition("block", "island")
    for epoch in range(EPOCHS):
        settled = cut_lineage(islands.withColumn("best", settle("block", "island", "sizes", "own", "guest")))
        sent = settled.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("best.bin_of").alias("guest"))
        islands = settled.select("block", "island", "sizes", F.col("best.bin_of").alias("own")).join(sent, ["block", "island"])
    chosen = settled.groupBy("block").agg(F.min_by("best.bin_of", F.struct("best.n_bins", "best.waste", "island")).alias("bin_of"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows = pa.RecordBatch.from_struct_array(batch.column(1)[row].values)
                bins = batch.column(2)[row].values.to_numpy()
                order = np.argsort(bins, kind="stable")
                length = rows.column("length").to_numpy()[order]
                ahead = np.cumsum(length) - length
                first = np.searchsorted(bins[order], bins[order])
                yield pa.RecordBatch.from_arrays(
                    [*rows.take(pa.array(order)).columns,
                     pa.array(bins[order].astype(np.int64) + (batch.column(0)[row].as_py() << 20)),
                     pa.array(ahead - ahead[first])], [*rows.schema.names, "sequence_id", "offset"])

    packed = items.join(chosen, "block").select("block", "items", "bin_of") \
        .mapInArrow(place, PIECE + ", sequence_id long, offset long")
    return packed.union(full)
