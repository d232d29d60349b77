"""Scalar expressions of the risk model: usable values, risk levels and R²."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_usable(value="value") -> Column:
    """A reading is usable when it is neither NULL nor NaN."""
    v = _c(value)
    return v.isNotNull() & ~F.isnan(v)


def nan_to_null(value="value") -> Column:
    v = _c(value)
    return F.when(F.isnan(v), F.lit(None).cast("double")).otherwise(v)


def risk_index(residual, lower, upper) -> Column:
    """0, 1 or 2: how many of the two thresholds the residual reaches (both inclusive)."""
    r = _c(residual)
    return ((r >= _c(lower)).cast("int") + (r >= _c(upper)).cast("int")).cast("int")


def r2_from_sums(n, sse, sst, is_constant) -> Column:
    """1 - SSE/SST; with SST = 0 it is 1 for an exact fit, else 0; NULL under 2 points."""
    n, sse, sst, is_constant = _c(n), _c(sse), _c(sst), _c(is_constant)
    return (F.when(n < 2, F.lit(None).cast("double"))
            .when(is_constant | (sst <= 0), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))
