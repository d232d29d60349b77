"""Turn raw documents into packed training sequences, one written table after the other.

Each stage takes (spark, docs, base) and returns a DataFrame. All but the last keep the columns of
``documents``, whatever other columns there are and however they are named.

In every stage, an empty table gives an empty one, and rows that repeat an id are rows of one
document. Null and empty texts fail the first stage; where a later stage gets some, they stay
through line and near-duplicate removal, are never drawn for their words, and pack as one end id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import genetic_packing, line_chunks, line_labels, minhash_links, source_budget
from tidemark.llm.columns import brought_back, set_aside
from tidemark.llm.encoding import vocabulary_path
from tidemark.llm.queries import MIXTURE_WEIGHTS, mixture_tree, table
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import run_dir


def keep_content(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that fail the counts or consist of boilerplate lines."""
    chain = line_labels.fit(docs, table(spark, base, "labels"))
    judged = line_labels.judge(set_aside(docs, "doc_id", "text"), chain)
    return brought_back(judged.where("quality.kept"), docs.columns, "doc_id", "text")


def drop_shared_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove repeated passages, and documents of which nothing but blanks is left."""
    used = ["doc_id", "text", "n_chars"]
    left = line_chunks.drop_repeated_chunks(set_aside(docs, *used))
    changed = F.col("chunks_removed") > 0
    left = left.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")) \
        .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return brought_back(left, docs.columns, *used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    copies = minhash_links.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(bounded_broadcast(copies), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def meet_source_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Draw nine tenths of the number of words by MIXTURE_WEIGHTS; scarce documents come up to four times."""
    used = ["doc_id", "text", "lang", "source"]
    drawn = source_budget.draw_mixture(set_aside(docs, *used), mixture_tree(), max_epochs=4, weights=MIXTURE_WEIGHTS)
    return brought_back(drawn, docs.columns, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut and pack the documents into sequences of 1024 tokens."""
    return genetic_packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_content),
    ("line dedup", drop_shared_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", meet_source_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read again."""
    folder, docs = run_dir(spark, "corpus"), table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
