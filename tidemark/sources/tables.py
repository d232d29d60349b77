"""Readers of the job's input tables.

Each table is one Parquet dataset under a base folder (``{base}/{name}.parquet``). Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan of whatever a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
