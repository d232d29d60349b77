"""Joins of the large reading tables with small, catalog-derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalog-side row is a handful of ids, dates and a short name (well under 200 bytes), so
# this bound keeps a broadcast table under about 100 MB.
MAX_BROADCAST_ROWS = 500_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when a row count proves it is under ``max_rows``.

    Catalog-derived tables (jobs x tags, device channels) come out of joins whose size Spark
    cannot estimate, so the planner might otherwise broadcast the reading side or shuffle
    the readings by tag, which puts a hot tag's rows in one task. The count runs on the small
    plan only; above the bound the join is left to Spark (shuffled, with skew splitting).
    """
    return F.broadcast(small) if small.count() <= max_rows else small


# A key's rows meet in this many tasks when a table of facts is too large to broadcast.
SPREAD = 64


def attach(rows: DataFrame, facts: DataFrame, keys: list[str], spread: str, how: str = "inner",
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join one row of facts for each key to a large table, without gathering a key's rows in one task.

    ``facts`` is counted, so it should be stored already. Under ``max_rows`` it is broadcast. Beyond,
    the rows of a key are dealt to ``SPREAD`` parts by the column ``spread``, and each part gets a
    copy of the key's facts.
    """
    if facts.count() <= max_rows:
        return rows.join(F.broadcast(facts), keys, how)
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(SPREAD)))
    return dealt.join(facts.withColumn("_part", parts), [*keys, "_part"], how).drop("_part")
