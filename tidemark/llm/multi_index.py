"""Nearest neighbours with an inverted multi-index.

Vectors are halved, and each half is quantised with its own small codebook. A pair of centroids
is a cell. For a query, cells are visited in order of the summed distances of its halves to the
two centroids, with a heap over centroid pairs, until they hold a set share of all vectors. Their
entries are then ranked by exact distance.

The codebooks are fitted on at most ``SAMPLE`` vectors. Every vector is indexed. Equal vectors are
one entry that lists as many of their smallest ids as a result can hold, so a very common vector
costs no more than a rare one and no neighbour is lost.

The index is dealt evenly to parts. A query goes to each part once, with the distance up to which
cells are visited, and brings back its nearest entries there. Rows between the steps thus grow with
the number of queries, not with that of the cells they visit.

Vectors that are null, all zero, of another length than most, or hold a null or non-finite
component take no part. A null id takes no part either. Rows that repeat an id with the same
vector count once. Fewer neighbours come back only if there are fewer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

SAMPLE = 20_000
CELL_VECTORS = 32
MAX_CENTROIDS = 128
PARTS, PART_VECTORS = 32, 200_000  # more parts only where they would hold more vectors
# Vectors without much structure need a large share: directions drawn at random reach a recall
# of 0.95 with half of all vectors, clustered ones with far fewer.
MIN_CANDIDATES, SHARE = 4_000, 0.5


def k_means(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    centres = rows[np.random.default_rng(seed).choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, weights=c, minlength=k) for c in rows.T], 1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, good enough to choose among centroids."""
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)


def visit(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> float:
    """The summed distance up to which cells are visited, nearest first, until they hold ``wanted`` vectors."""
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far = first[one], second[two]
    heap, reach, held = [(near[0] + far[0], 0, 0)], 0.0, 0
    while heap and held < wanted:
        reach, i, j = heapq.heappop(heap)
        held += int(sizes[int(one[i]) * len(second) + int(two[j])])
        # Each pair is reached once: along the first half from column 0, then along the second.
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        if j + 1 < len(two):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
    return float(reach)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and vector of the rows that take part."""
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite) \
        .where(F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, share: float = SHARE,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank, vec_id, score (the distance).

    ``is_query`` is a condition on ``vec_id``; ``share`` of all vectors are ranked exactly for each.
    """
    rows = cut_lineage(usable(vectors, vec_id, vector).distinct())
    ranked = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))) \
        .where(F.col("n") <= k + 1)
    entries = cut_lineage(ranked.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                          .withColumn("entry", F.col("ids")[0]))
    total = entries.count()
    if not total:
        return entries.select(F.col("entry").alias("query_id"), F.lit(1).alias("rank"), F.col("entry").alias("vec_id"),
                              F.lit(0.0).alias("score"))
    sample = _matrix(entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE).select("vector").toArrow()["vector"])
    half = (sample.shape[1] + 1) // 2
    centroids = max(1, min(MAX_CENTROIDS, round((total / CELL_VECTORS) ** 0.5), len(sample)))
    books = [k_means(part, centroids) if part.shape[1] else np.zeros((1, 0))
             for part in (sample[:, :half], sample[:, half:])]

    @F.arrow_udf("int")
    def cell_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _matrix(batch)
            one, two = (_distances(part, book).argmin(1) for part, book in zip((x[:, :half], x[:, half:]), books))
            yield pa.array(one * len(books[1]) + two, pa.int32())

    index = cut_lineage(entries.withColumn("cell", cell_of("vector")))
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, n in index.groupBy("cell").count().collect():  # at most MAX_CENTROIDS squared rows
        sizes[cell] = n
    parts = max(PARTS, -(-total // PART_VECTORS))
    candidates = max(MIN_CANDIDATES, int(share * total))

    def ways(q: np.ndarray) -> list[np.ndarray]:
        """Squared distances of a query's halves to the centroids, to the last digit the same in every batch."""
        return [((part - book) ** 2).sum(1) for part, book in zip((q[:half], q[half:]), books)]

    @F.arrow_udf("double")
    def reach_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visit(*ways(q), sizes, candidates) for q in _matrix(batch)], pa.float64())

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(queries):
            x, entry = _matrix(held["vector"]), held["entry"].to_numpy()
            one, two = np.divmod(held["cell"].to_numpy(), len(books[1]))
            for query, reach, q in zip(queries["query"].to_numpy(), queries["reach"].to_numpy(), _matrix(queries["sought"])):
                near, far = ways(q)
                visited = np.flatnonzero(near[one] + far[two] <= reach)
                distance = np.sqrt(((x[visited] - q) ** 2).sum(1))
                if len(distance) > k + 1:
                    close = distance <= np.partition(distance, k)[k]
                    visited, distance = visited[close], distance[close]
                best = np.lexsort((entry[visited], distance))[: k + 1]
                found.append((np.full(len(best), query), entry[visited[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        return pa.table({"query": pa.array(columns[0], pa.int64()), "entry": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    asked = rows.where(is_query).join(entries.select("vector", F.col("entry").alias("query")), "vector")
    asked = cut_lineage(asked.select(F.col("vec_id").alias("query_id"), "query"))
    queries = entries.select(F.col("entry").alias("query"), "vector").join(asked.select("query").distinct(), "query") \
        .select("query", F.col("vector").alias("sought"), reach_of("vector").alias("reach")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    held = index.select("entry", "vector", "cell", F.pmod(F.xxhash64("entry"), F.lit(parts)).cast("int").alias("part"))
    hits = held.groupBy("part").cogroup(queries.groupBy("part")).applyInArrow(search, "query long, entry long, score double")

    def top(rows: DataFrame, by: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(by).orderBy("score", other)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    # One more than asked for, because the query itself may be among them.
    close = top(hits, "query", "entry", k + 1).join(entries.select("entry", "ids"), "entry") \
        .select("query", "score", F.explode("ids").alias("vec_id"))
    close = top(close, "query", "vec_id", k + 1).drop("rank")
    answers = asked.join(close, "query").where("query_id != vec_id")
    return top(answers, "query_id", "vec_id", k).select("query_id", "rank", "vec_id", "score")
