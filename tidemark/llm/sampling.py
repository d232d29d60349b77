"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns labels from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    classes=(0, 1)) -> DataFrame:
    """Text and label of at most ``per_class`` documents of each class, in a fixed hash order.

    Only the label rows are sorted; they are few by construction and are broadcast to the scan.
    """
    keys = labels.where(~held_out() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    parts = [keys.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for c in classes]
    chosen = reduce(DataFrame.union, parts).dropDuplicates(["doc_id"])
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
