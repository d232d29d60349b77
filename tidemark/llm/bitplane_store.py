"""Store token ids of a corpus as compressed byte planes, with an index of where documents lie.

Documents are encoded in ascending order of id. Whole documents fill chunks of about
``CHUNK_IDS`` ids. A chunk's ids are cut into blocks of ``BLOCK_IDS``, and each block is
transposed: all lowest bytes first, then all second bytes, and so on. Every plane is compressed
on its own, which pays because the upper bytes hardly vary. A chunk also lists its documents and
their sizes, so any document is found and decoded without reading the chunks before it.

The chunks are a Parquet dataset written by Spark, so storage, retries and commits are Spark's.
A null text is an empty one. Each document ends with ``END_ID``. Rows with equal ids stand next
to each other in order of their text; null ids come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import END_ID, TextEncoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
LEVEL = 1
FORMAT = ("shard int, chunk int, n_ids long, doc_ids array<long>, sizes array<long>, "
          "blocks array<struct<n: int, planes: array<binary>>>")


def pack(ids: np.ndarray) -> list[dict]:
    """Byte planes of each block of unsigned 32-bit ids, each compressed."""
    packer = zstandard.ZstdCompressor(level=LEVEL)
    blocks = (ids[i: i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))
    return [{"n": len(b), "planes": [packer.compress(np.ascontiguousarray(plane).data)
                                     for plane in b.astype("<u4").view(np.uint8).reshape(-1, 4).T]} for b in blocks]


def unpack(blocks: list[dict]) -> np.ndarray:
    """The ids of a chunk's blocks."""
    opener, found = zstandard.ZstdDecompressor(), [np.zeros(0, "<u4")]
    for block in blocks:
        planes = [np.frombuffer(opener.decompress(p), np.uint8) for p in block["planes"]]
        found.append(np.stack(planes, 1).reshape(-1).view("<u4"))
    return np.concatenate(found)


def write_ids(documents: DataFrame, path: str, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the chunks below ``path``, a new folder."""
    schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("planes", pa.list_(pa.binary()))])))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, chunk = TextEncoder(vocabulary), TaskContext.get().partitionId(), 0
        names: list[int] = []
        parts: list[np.ndarray] = []
        end, held = np.array([END_ID], np.uint32), 0

        def flush() -> pa.RecordBatch:
            row = {"shard": shard, "chunk": chunk, "n_ids": held, "doc_ids": names,
                   "sizes": [len(p) + 1 for p in parts[::2]], "blocks": pack(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                names.append(name)
                parts += [ids, end]
                held += len(ids) + 1
                if held >= CHUNK_IDS:
                    yield flush()
                    names, parts, held, chunk = [], [], 0, chunk + 1
        if names:
            yield flush()

    documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(encode, FORMAT).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the stored chunks."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                base, names, sizes, blocks = (batch.column(i)[row] for i in range(4))
                sizes = np.array(sizes.as_py(), np.int64)
                data = unpack(blocks.as_py()).tobytes()
                ends = np.cumsum(sizes)
                crcs = [zlib.crc32(data[4 * (e - s): 4 * e]) for s, e in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [names.values.cast(pa.int64()), pa.array(ends - sizes + base.as_py()), pa.array(sizes),
                     pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    chunks = spark.read.schema(FORMAT).parquet(path)
    # Shards are few, one for each writing task; their totals are summed first, then chunks within each.
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", earlier.alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("shard", "chunk", "n_ids").join(shards, "shard").select(
        "shard", "chunk", (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("base"))
    return chunks.join(starts, ["shard", "chunk"]).select("base", "doc_ids", "sizes", "blocks") \
        .mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
