"""Remove passages of several lines that an earlier document of the corpus has.

A rolling hash runs over the hashes of every two lines in a row. Where it occurs nowhere else in the
corpus, the text is new, and a chunk ends. Inside repeated text, a chunk also ends where the hash is
a multiple of ``CHUNK_LINES``. Both depend on the lines alone, so copies are cut alike wherever they
stand, and no repeated passage is too short to hold a chunk. Single lines of ``LONG_LINE`` bytes or
more are chunks of their own; other single lines stay.

Of equal passages the document with the smallest id keeps its first; all later ones go. Each chunk is
compared byte for byte with the text it repeats. Where any copy differs, equal hashes were chance, and
all copies of that chunk stay.

Blank lines belong to the line before them: they are compared between two lines, but do not make
a passage out of a single one. All work is done by Spark's own functions.

Null texts stay null, and empty ones empty. Rows with equal ids count as one document and keep
the same passages; null ids count as one document that comes last. Other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.session import cut_lineage

LONG_LINE = 250
CHUNK_LINES = 8
_LAST = (1 << 63) - 1
# A line feed before a line that is not blank.
_NEXT_LINE = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\x20\x09-\x0D])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _lines(text: Column) -> Column:
    """The text's lines, each with the blank lines after it; only the first can be blank itself."""
    return F.split(text, _NEXT_LINE)


def _bare(line: Column) -> Column:
    return F.substring_index(line, "\n", 1)


def _rolling_hashes(text: Column) -> Column:
    """Hashes of every two lines in a row and of long lines: number of the first line, number of lines, hash."""
    def hashed(at: Column, size: int, value: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(size).alias("size"), value.alias("_hash"))

    def ends(lines: Column) -> Column:
        return F.transform(lines, lambda line: F.xxhash64(_bare(line)))

    def pair(lines: Column, bare: Column, line: Column, at: Column) -> Column:
        some = (at > 0) | line.rlike(r"[^\x20\x09-\x0D]")
        return F.when(some & (at < F.size(lines) - 1), F.xxhash64(F.xxhash64(line), F.get(bare, at + 1)))

    return _let(_lines(text), lambda lines: _let(ends(lines), lambda bare: F.concat(
        F.transform(lines, lambda line, at: hashed(at, 2, pair(lines, bare, line, at))),
        F.transform(lines, lambda line, at: hashed(at, 1, F.when(F.octet_length(_bare(line)) >= LONG_LINE, F.get(bare, at)))))))


def _chunks(hashes: DataFrame) -> DataFrame:
    """Repeated chunks: lines ``start`` to ``end`` of a row, and where the kept text begins (doc, row and line)."""
    shared = hashes.groupBy("_hash").agg(F.min("_doc").alias("kept_doc"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = bounded_broadcast(cut_lineage(shared))
    kept = hashes.join(shared, "_hash").where("_doc = kept_doc") \
        .groupBy("_hash", "kept_doc").agg(F.min(F.struct("_row", "at")).alias("kept")) \
        .select("_hash", "kept_doc", F.col("kept._row").alias("kept_row"), F.col("kept.at").alias("kept_at"))

    # The document that keeps a passage keeps its first one, and what overlaps with that.
    first = F.min("at").over(Window.partitionBy("_doc", "_row", "_hash"))
    copied = ["_doc", "_row", "size", "kept_doc", "kept_row", "shift"]
    along = Window.partitionBy(*copied).orderBy("at")
    goes_on = (F.lag("at").over(along) >= F.col("at") - 1) & (F.lag("_hash").over(along) % CHUNK_LINES != 0)
    return hashes.join(bounded_broadcast(cut_lineage(kept)), "_hash").repartition("_doc", "_row") \
        .withColumn("_first", first).where("_doc != kept_doc OR at >= _first + size") \
        .withColumn("shift", F.col("at") - F.col("kept_at")) \
        .withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("chunk", F.sum("begins").over(along)) \
        .groupBy(*copied, "chunk").agg(F.min("at").alias("start"), F.expr("max(at) + size - 1").alias("end")) \
        .select("_doc", "_row", "start", "end", "kept_doc", "kept_row", F.expr("start - shift").alias("kept_at"))


def _differing(rows: DataFrame, text: str, chunks: DataFrame) -> DataFrame:
    """The chunks (kept_doc, kept_row, kept_at, lines) of which not all copies equal the kept text."""
    chunks = chunks.withColumn("lines", F.expr("end - start"))
    same = ["kept_doc", "kept_row", "kept_at", "lines"]
    kept = chunks.select(F.col("kept_doc").alias("_doc"), F.col("kept_row").alias("_row"), F.col("kept_at").alias("start"), *same)
    places = chunks.select("_doc", "_row", "start", *same).union(kept.distinct()) \
        .groupBy("_doc", "_row").agg(F.collect_list(F.struct("start", *same)).alias("_places"))

    def cut(lines: Column, place: Column) -> Column:
        whole = F.slice(lines, place.start + 1, place.lines)
        return F.struct(*[place[c].alias(c) for c in same],
                        F.concat_ws("\n", whole, _bare(F.get(lines, place.start + place.lines))).alias("passage"))

    texts = rows.select("_doc", "_row", F.col(text).alias("_text")).join(places.hint("shuffle_hash"), ["_doc", "_row"]) \
        .select(F.inline(_let(_lines(F.col("_text")), lambda lines: F.transform("_places", lambda place: cut(lines, place)))))
    return texts.groupBy(*same, "passage").count().groupBy(*same).count().where("count > 1").select(*same)


def _without(lines: Column, gone: Column) -> Column:
    """The lines but those whose numbers are in ``gone``, which is sorted: the slices between them."""
    return _let(F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines))), lambda ends: F.flatten(
        F.transform(F.slice(ends, 2, F.size(ends)),
                    lambda end, i: F.slice(lines, ends[i] + 2, end - ends[i] - 1))))


def drop_repeated_chunks(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated passages, and how many runs of lines each lost, in ``chunks_removed``."""
    # Rows are told apart by their text where ids are equal.
    rows = documents.withColumns({"_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "_row": F.xxhash64(text)})
    hashes = rows.select("_doc", "_row", F.inline(_rolling_hashes(F.col(text)))).where("_hash IS NOT NULL")
    chunks = cut_lineage(_chunks(cut_lineage(hashes)))
    differing = bounded_broadcast(cut_lineage(_differing(rows, text, chunks)))
    repeats = chunks.withColumn("lines", F.expr("end - start")).join(differing, differing.columns, "left_anti") \
        .groupBy("_doc", "_row").agg(F.collect_list(F.sequence("start", "end")).alias("_gone")) \
        .withColumn("_gone", F.sort_array(F.array_distinct(F.flatten("_gone"))))

    found = rows.join(repeats.hint("shuffle_hash"), ["_doc", "_row"], "left")
    left = F.when(F.col("_gone").isNull(), F.col(text)) \
        .otherwise(_let(_lines(F.col(text)), lambda lines: F.array_join(_without(lines, F.col("_gone")), "\n")))
    runs = F.size(F.filter("_gone", lambda at, i: (i == 0) | (F.get("_gone", i - 1) < at - 1)))
    return found.select(*[left.alias(c) if c == text else F.col(c) for c in documents.columns],
                        F.when(F.col("_gone").isNull(), 0).otherwise(runs).alias("chunks_removed"))
