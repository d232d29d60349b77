"""Operators on landed readings: usable values and per-time points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import is_usable


def usable_readings(readings: DataFrame, value: str = "value") -> DataFrame:
    """Rows whose value is neither NULL nor NaN (the filter reaches the Parquet scan)."""
    return readings.filter(is_usable(value))


def series_points(readings: DataFrame, keys=("tag_id",), time_col: str = "epoch_s") -> DataFrame:
    """One point per series key and measurement time: the mean of its usable values."""
    keys = list(keys)
    return (usable_readings(readings)
            .groupBy(*keys, time_col)
            .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")))
