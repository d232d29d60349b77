"""Keep a table's other columns out of an operator's way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(rows: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one struct, so that none meets a name the operator makes."""
    others = [F.col(f"`{c}`") for c in rows.columns if c not in used] or [F.lit(None).alias("nothing")]
    return rows.select(*used, F.struct(*others).alias("others"))


def brought_back(rows: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """The named columns again: those used as they are now, all others as they were."""
    return rows.select(*[F.col(c) if c in used else F.col(f"others.`{c}`") for c in columns])
