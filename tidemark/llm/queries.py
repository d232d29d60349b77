"""Corpus queries over the tables below ``base``: each applies one operator to a whole table."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (bitplane_store, byte_pairs, compression_score, genetic_packing, language_codes, line_chunks,
                          line_labels, minhash_links, multi_index, periodic_runs, source_budget, url_filter, vector_codes)
from tidemark.llm.encoding import vocabulary_path
from tidemark.llm.sampling import held_out
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import run_dir

MIXTURE_WEIGHTS = {("crawled",): 1.0, ("curated",): 2.0}


def mixture_tree() -> dict[str, Column]:
    """Domain, language and source; sources numbered below 10 are crawled, the others curated."""
    number = F.try_to_number(F.regexp_extract("source", r"(\d+)$", 1), F.lit("999999999"))
    return {"domain": F.when(number < 10, "crawled").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page address."""
    return url_filter.judge_urls(table(spark, base, "pages").select("page_id", "url")).select("page_id", "url_check.*")


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return multi_index.nearest(table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def text_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    documents = table(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out())
    model = language_codes.fit(documents.where("NOT held_out"))
    return language_codes.identify(documents, model).select("doc_id", "held_out", "language.*")


def without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_chunks.drop_repeated_chunks(table(spark, base, "documents").select("doc_id", "text"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    chain = line_labels.fit(documents, table(spark, base, "labels"))
    return line_labels.judge(documents, chain).select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent alike."""
    return minhash_links.near_duplicates(table(spark, base, "documents"), words=2)


def stored_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's token ids lie in a newly written store, and their checksum."""
    path = run_dir(spark, "token-ids")
    bitplane_store.write_ids(table(spark, base, "documents"), path, vocabulary_path())
    return bitplane_store.read_documents(spark, path)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The chance that a document is of good quality, and the decision at 0.7."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    model = compression_score.fit(documents, table(spark, base, "labels"))
    return compression_score.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1024 tokens."""
    return genetic_packing.pack(table(spark, base, "documents"), vocabulary_path())


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The documents drawn, in up to four epochs, for a mixture that meets the weights of MIXTURE_WEIGHTS."""
    documents = table(spark, base, "documents").select("doc_id", "text", "lang", "source")
    return source_budget.draw_mixture(documents, mixture_tree(), max_epochs=4, weights=MIXTURE_WEIGHTS) \
        .select("doc_id", "epoch", "lang", "source", source_budget.word_count().alias("tokens"))


def round_trip_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids under many-language ranks, and of the bytes they decode to."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    return table(spark, base, "documents").select("doc_id", byte_pairs.encode("text", ranks).alias("ids")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode("ids", ranks), 256).alias("decoded_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """How many runs of repeated words each document has, the one with most turns, and digests of all and of the rest."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("turns"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_code_errors(spark: SparkSession, base: str) -> DataFrame:
    """The code of every vector, its error, and the summed error of all vectors with its label."""
    codes, books = vector_codes.compress(table(spark, base, "embeddings").select("vec_id", "embedding", "label"))
    digest = sha256(",".join(map(str, books.flatten().tolist())).encode()).hexdigest()
    digits = F.lower(F.hex("code"))
    codes = codes.select("row.vec_id", "row.label", digits.alias("code"), "error")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(totals), F.col("label").eqNullSafe(F.col("of_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
