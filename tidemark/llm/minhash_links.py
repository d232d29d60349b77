"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is the set of its distinct word shingles. Documents with equal sets form one class
and are compared through its smallest id, so a flood of exact copies costs one comparison.
Each class gets ``PERMUTATIONS`` minima. Groups of them make band keys, and classes that share a
band are candidates. Of every minimum only the lowest two bits are kept, packed 32 to a long;
counting equal ones estimates the similarity, corrected for chance matches, and drops candidates
far below the limit. What remains is confirmed on the full sets.

Each class is first compared with two hubs, the smallest and largest id in its bands. Where that
leaves the members of a band in several components, these are compared block by block within
tasks, which pass over pairs that links already connect. So a large group of near copies never
becomes rows of pairs, and no link between components is lost.

Documents without words have an empty set and link with nothing. Null ids are left out. Rows
that repeat an id are one document, which links with whatever any of its rows is similar to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scan import FOLDED_WORD_BYTES, Chunk, chunks, mix
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import cut_lineage, run_dir

BANDS, ROWS = 40, 5
PERMUTATIONS = BANDS * ROWS
BITS = 2
LANES = 64 // BITS
WORDS = -(-PERMUTATIONS // LANES)
BLOCK = 500
SLACK = 0.25  # about seven standard errors of the estimate at a similarity of 0.8

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 1 << 32, PERMUTATIONS, np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def shingles(chunk: Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's word runs, sorted within the text, and where texts begin.

    A text with fewer than ``words`` words has one shingle, its whole sequence.
    """
    starts = chunk.word_starts()
    hashes = chunk.hashes(starts, FOLDED_WORD_BYTES)
    _, first = chunk.owner(starts)
    joined = hashes.copy()
    for k in range(1, words):
        joined[: len(hashes) - k] = mix(joined[: len(hashes) - k] * np.uint64(3) ^ hashes[k:])
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            sets.append(np.unique(joined[a: b - words + 1]))
        elif b > a:
            whole = hashes[a: a + 1]
            for k in range(a + 1, b):
                whole = mix(whole * np.uint64(3) ^ hashes[k: k + 1])
            sets.append(whole ^ np.uint64(b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def signatures(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the minima of each non-empty set."""
    starts = bounds[:-1]
    low = (mix(values) >> np.uint64(32)).astype(np.uint32)
    minima = np.stack([np.minimum.reduceat(low * a + b, starts) for a, b in zip(_FACTORS, _TERMS)], 1)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(5) ^ minima[:, r::ROWS].astype(np.uint64) + np.uint64(r))
    keys ^= mix(np.arange(BANDS, dtype=np.uint64))
    bits = np.zeros((len(starts), WORDS * LANES), np.uint64)
    bits[:, :PERMUTATIONS] = mix(minima.astype(np.uint64)) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(LANES, dtype=np.uint64) * np.uint64(BITS)
    packed = np.bitwise_or.reduce(bits.reshape(len(starts), WORDS, LANES) << shifts, 2)
    return keys.view(np.int64), packed.view(np.int64)


def sketch(documents: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set (two longs), band keys and packed bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch.column(1)):
                values, bounds = shingles(chunk, words)
                size = np.diff(bounds)
                some = np.flatnonzero(size)
                at = np.append(bounds[:-1][some], len(values))
                digests = np.zeros((2, len(chunk)), np.uint64)
                keys = np.zeros((0, BANDS), np.int64), np.zeros((0, WORDS), np.int64)
                if len(some):
                    digests[0, some] = np.add.reduceat(mix(values), at[:-1])
                    digests[1, some] = np.add.reduceat(mix(~values), at[:-1])
                    keys = signatures(values, at)
                lists = [np.empty(len(chunk), object) for _ in keys]
                for into, rows in zip(lists, keys):
                    into[:] = [[]] * len(chunk)
                    for i, row in zip(some, rows):
                        into[i] = row
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[done: done + len(chunk)], pa.array(size, pa.int64()),
                     pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
                     *[pa.array(x, pa.list_(pa.int64())) for x in lists]],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "bits"])
                done += len(chunk)

    return documents.where(F.col(doc_id).isNotNull()) \
        .select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .mapInArrow(run, "doc_id long, n_shingles long, digest_a long, digest_b long, "
                         "bands array<long>, bits array<long>")


def similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets estimated from their packed bits: equal lanes, less those equal by chance."""
    differ = []
    for w in range(WORDS):
        x = a[w].bitwiseXOR(b[w])
        differ.append(F.bit_count((x.bitwiseOR(F.shiftright(x, 1))).bitwiseAND(F.lit(0x5555555555555555))))
    equal = 1 - reduce(Column.__add__, differ) / PERMUTATIONS
    return (equal - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def stored(rows: DataFrame) -> DataFrame:
    """The rows written to shared storage and read again.

    Loops use this instead of checkpoints, whose plans keep inferred constraints that grow by the round.
    """
    path = run_dir(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connect(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id (columns a, b) can reach: columns id, component.

    In each round every node moves to its smallest neighbour's smallest neighbour, and the links
    shrink to those between the places reached. The smallest id of a component never moves.
    """
    label = None
    links = stored(links.where("a != b").distinct())
    while not links.isEmpty():
        both = links.select(F.col("a").alias("id"), F.col("b").alias("to")).union(links.select("b", "a"))
        step = both.groupBy("id").agg(F.least("id", F.min("to")).alias("to"))
        onward = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
        step = stored(step.join(onward, "to").select("id", F.col("next").alias("to")))
        if label is None:
            label = step.withColumnRenamed("to", "component")
        else:
            moved = step.withColumnRenamed("id", "component")
            label = stored(label.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")))
        a, b = (step.select(F.col("id").alias(k), F.col("to").alias(f"to_{k}")) for k in "ab")
        links = stored(links.join(a, "a").join(b, "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if label is None else label


def confirm(pairs: DataFrame, sets: DataFrame, at_least: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets reach the similarity, in percent."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            good = [linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), at_least)
                    for x, y in zip(ours, theirs)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def settle(member: DataFrame, bits: DataFrame, sets: DataFrame, at_least: int) -> DataFrame:
    """Links (a, b) that join components whose members (band, first, doc_id, component) share a band.

    Documents that shared bands connect form a neighbourhood. It is dealt into blocks, and every two
    blocks meet in one task, which compares members of different components until they are linked.
    A task holds two blocks at most and returns fewer links than it has components.
    """
    around = connect(member.select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct())
    near = cut_lineage(member.select("doc_id", "component").distinct()
                       .join(around.select(F.col("id").alias("doc_id"), F.col("component").alias("near")), "doc_id"))
    counts = near.groupBy("near").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = near.join(counts, "near").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("doc_id", "component", "near", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                (F.col("own") > F.col("other")).alias("second"))

    def compare(table: pa.Table) -> pa.Table:
        ids, group, second = (table[c].to_numpy() for c in ("doc_id", "component", "second"))
        group = group.copy()
        packed = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), WORDS)
        full = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_numpy()]
        crossing = table["i"][0] != table["j"][0]
        links = []
        for row in range(len(ids)):
            open_ = group != group[row]
            open_[: row + 1] = False
            if crossing:
                open_ &= second != second[row]
            alike = np.flatnonzero(open_)
            guess = _similarity(packed[row], packed[alike])
            likely = guess >= at_least / 100 - SLACK
            for other in alike[likely][np.argsort(-guess[likely], kind="stable")]:
                if group[other] != group[row] and linked(full[row], full[other], at_least):
                    links.append((ids[row], ids[other]))
                    group[group == group[other]] = group[row]
        return pa.table({k: pa.array([x[n] for x in links], pa.int64()) for n, k in enumerate("ab")})

    return dealt.join(bits, "doc_id").join(sets, "doc_id").groupBy("near", "i", "j").applyInArrow(compare, "a long, b long")


def _similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``similarity`` for NumPy rows of packed bits."""
    x = one ^ others
    differ = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(1)
    return (1 - differ / PERMUTATIONS - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def linked(x: np.ndarray, y: np.ndarray, at_least: int) -> bool:
    """Whether two sorted sets reach the similarity, in percent."""
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= at_least * (len(x) + len(y) - common)


def full_sets(documents: DataFrame, wanted: DataFrame, words: int, doc_id: str, text: str) -> DataFrame:
    """The whole shingle sets of the wanted documents, as sorted little-endian longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch.column(1)):
                values, bounds = shingles(chunk, words)
                rows = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[done: done + len(chunk)],
                                                  pa.array(rows, pa.binary())], ["doc_id", "shingles"])
                done += len(chunk)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).join(wanted, "doc_id")
    return rows.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def near_duplicates(documents: DataFrame, words: int = 5, at_least: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id reachable over links) and kept, for each document.

    ``at_least`` is the similarity, in percent, from which two sets are linked.
    """
    sketches = cut_lineage(sketch(documents, words, doc_id, text))
    alike = F.when(F.col("n_shingles") > 0, F.lit(0)).otherwise(F.col("doc_id"))
    keyed = sketches.withColumn("apart", alike)
    of_class = ["digest_a", "digest_b", "n_shingles", "apart"]
    classes = cut_lineage(keyed.select("doc_id", *of_class).groupBy(*of_class).agg(F.min("doc_id").alias("class_id")))
    heads = classes.where("n_shingles > 0").select(F.col("class_id").alias("doc_id"))
    banded = sketches.join(heads, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = cut_lineage(banded.join(hubs, "band").dropDuplicates(["band", "doc_id"]))

    wanted = cut_lineage(shared.select("doc_id").distinct())
    bits = sketches.select("doc_id", "bits").join(wanted, "doc_id")
    sets = cut_lineage(full_sets(documents, bounded_broadcast(wanted), words, doc_id, text))

    def links(pairs: DataFrame) -> DataFrame:
        a, b = (bits.select(F.col("doc_id").alias(k), F.col("bits").alias(f"bits_{k}")) for k in "ab")
        near = pairs.join(a, "a").join(b, "b") \
            .where(similarity(F.col("bits_a"), F.col("bits_b")) >= at_least / 100 - SLACK).select("a", "b")
        return confirm(near, sets, at_least)

    hub = shared.groupBy("doc_id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    to_hub = hub.select(F.col("low").alias("a"), F.col("doc_id").alias("b")) \
        .union(hub.select("doc_id", "high")).where("a < b").distinct()
    found = cut_lineage(links(to_hub))
    label = connect(found)

    member = shared.select("band", "doc_id").join(label.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    torn = member.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                      F.min("doc_id").alias("first")).where("x < y")
    member = cut_lineage(member.join(torn.select("band", "first"), "band"))
    if not member.isEmpty():
        more = cut_lineage(settle(member, bits, sets, at_least))
        label = connect(found.union(more))

    joined = classes.join(label.withColumnRenamed("id", "class_id"), "class_id", "left") \
        .withColumn("component_id", F.coalesce("component", "class_id")).select(*of_class, "component_id")
    return keyed.join(joined, of_class).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
