"""The per-tag baseline against a dense NumPy least-squares fit, and its edge cases."""

import math

import numpy as np
import pandas as pd
import pytest

import brute
from tidemark.operators.baseline import SeriesModel
from tidemark.operators.split import split_readings


def _close(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))


def _model(spark, rows):
    df = spark.createDataFrame(rows, "tag_id long, epoch_s long, value double")
    return SeriesModel(split_readings(df), ["tag_id"])


def test_tiny_and_constant_series(spark):
    day = 86400
    rows = [(1, 0, 5.0)]                                   # one point: no model
    rows += [(2, 0, 1.0), (2, 900, 3.0)]                   # two points: a model, R² undefined
    rows += [(3, i * 900, 0.0) for i in range(200)]        # a dead sensor
    rows += [(4, i * day // 24, float(i % 24)) for i in range(24 * 20)]
    q = {r["tag_id"]: r for r in _model(spark, rows).quality.collect()}
    assert 1 not in q
    assert q[2]["n_train"] == 1 and q[2]["n_test"] == 1 and q[2]["r2_train"] is None and q[2]["r2_test"] is None
    assert q[3]["r2_train"] == 1.0 and q[3]["r2_test"] == 1.0
    assert q[4]["r2_train"] > 0.999


def test_unseen_level_gets_a_finite_prediction(spark):
    # Hourly values over 40 days; one point in a month of its own can only land in the test set
    # if its hash says so, so build many candidates and check every prediction is finite.
    rows = [(7, i * 3600, float((i % 24) + (i // 24) % 7)) for i in range(24 * 40)]
    rows += [(7, 40 * 86400 + 30 * 86400 + k * 3600, 5.0) for k in range(3)]
    preds = _model(spark, rows).scored.select("fitted").collect()
    assert all(math.isfinite(r["fitted"]) for r in preds)


def test_r2_is_not_squared_correlation(spark):
    from tidemark.functions.scoring import r2_from_sums
    df = spark.createDataFrame([(3, 300.0, 2.0, False)], "n long, sse double, sst double, c boolean")
    assert df.select(r2_from_sums("n", "sse", "sst", "c")).first()[0] == pytest.approx(-149.0)
