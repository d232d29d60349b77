"""Longest unbroken stretches in time, found without gathering a whole series in one task.

Time is cut into ranges. Stretches are formed inside each range first. Only those that reach an
edge of their range, at most two for each range, are then compared across ranges and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_S = 7 * 86400


def join_across(pieces: DataFrame, keys: list[str], gap_s: int, merged: dict[str, Column]) -> DataFrame:
    """Join pieces that go on in a later range.

    ``pieces`` have keys, start_s, end_s, and whether they reach the first and last point of their range
    (``opens``, ``closes``). Two are one if they face each other with at most ``gap_s`` seconds
    between them. ``merged`` says how further columns are combined.
    """
    columns = [*keys, "start_s", "end_s", *merged]
    edge = F.col("opens") | F.col("closes")
    order = Window.partitionBy(*keys).orderBy("start_s")
    goes_on = F.col("opens") & F.lag("closes").over(order) & (F.col("start_s") - F.lag("end_s").over(order) <= gap_s)
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    joined = (pieces.filter(edge).withColumn("_begins", begins).withColumn("_whole", F.sum("_begins").over(order))
              .groupBy(*keys, "_whole").agg(F.min("start_s").alias("start_s"), F.max("end_s").alias("end_s"),
                                            *[how.alias(name) for name, how in merged.items()]))
    return pieces.filter(~edge).select(*columns).unionByName(joined.select(*columns))


def episodes(points: DataFrame, keys: list[str], time_col: str, hit: str, measure: str, gap_s: int,
             range_s: int = RANGE_S) -> DataFrame:
    """Longest runs of consecutive points with ``hit`` true, each at most ``gap_s`` after the one before.

    ``points`` have one row for each key and time. Output: keys, start_s, end_s, n_points, and the sum
    and maximum of ``measure`` as ``total`` and ``peak``.
    """
    if range_s < gap_s:
        raise ValueError("a time range must be at least as long as the gap that a run may have")
    place = [*keys, "_range"]
    order, whole = Window.partitionBy(*place).orderBy(time_col), Window.partitionBy(*place)
    t = F.col(time_col)
    goes_on = F.lag(hit).over(order) & (t - F.lag(time_col).over(order) <= gap_s)
    begins = F.when(F.col(hit) & ~F.coalesce(goes_on, F.lit(False)), 1).otherwise(0)
    numbered = (points.withColumn("_range", F.floor(t / range_s))
                .withColumns({"_begins": begins, "_first": F.min(time_col).over(whole), "_last": F.max(time_col).over(whole)})
                .withColumn("_run", F.sum("_begins").over(order)))
    pieces = numbered.filter(hit).groupBy(*place, "_run", "_first", "_last").agg(
        F.min(time_col).alias("start_s"), F.max(time_col).alias("end_s"), F.count(F.lit(1)).alias("n_points"),
        F.sum(measure).alias("total"), F.max(measure).alias("peak"))
    pieces = pieces.withColumns({"opens": F.col("start_s") == F.col("_first"), "closes": F.col("end_s") == F.col("_last")})
    return join_across(pieces, keys, gap_s, {"n_points": F.sum("n_points"), "total": F.sum("total"), "peak": F.max("peak")})
