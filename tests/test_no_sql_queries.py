"""Queries without a DuckDB statement, checked against brute-force versions of their definitions."""

import json
import math

import numpy as np
import pandas as pd
import pytest

import brute
import compare
from tidemark.plans import catalog_queries as cq
from tidemark.plans import curve_queries as kq
from tidemark.plans import feed_queries as fq


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def _usable(base):
    r = pd.read_parquet(f"{base}/readings.parquet")
    return r[r["value"].notna() & ~np.isnan(r["value"].astype(float))]


def test_approx_value_quantiles_rank_bound(spark, base):
    got = fq.approx_value_quantiles(spark, base).toPandas().set_index("tag_id")
    for tag, g in _usable(base).groupby("tag_id"):
        v = np.sort(g["value"].to_numpy(float))
        n = len(v)
        row = got.loc[tag]
        assert row["n"] == n and row["min_value"] == v[0] and row["max_value"] == v[-1]
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            ranks = np.nonzero(v == row[col])[0]
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_distinct_epochs_within_five_percent(spark, base):
    got = fq.approx_distinct_epochs(spark, base).toPandas().set_index("device_id")
    dev = pd.read_parquet(f"{base}/device_tags.parquet")[["device_id", "tag_id"]].drop_duplicates()
    j = _usable(base).merge(dev, on="tag_id")
    for d, g in j.groupby("device_id"):
        assert got.loc[d, "n_rows"] == len(g)
        exact = g["epoch_s"].nunique()
        assert abs(got.loc[d, "n_epochs_est"] - exact) <= 0.05 * exact


def test_approx_residual_thresholds_rank_bound(spark, base):
    cur = compare.duck(base, kq.CURRENT_STORED_CURVES_SQL)
    got = kq.approx_residual_thresholds(spark, base).toPandas()
    keys = ["curve", "BuildingId", "TriggerTime", "TagId"]
    j = got.set_index(keys)
    for key, g in cur.groupby(keys):
        v = np.sort(g["ResidualValue"].to_numpy(float))
        n = len(v)
        row = j.loc[key]
        assert row["n"] == n
        for q, col in ((0.75, "a75"), (0.9, "a90")):
            ranks = np.nonzero(v == row[col])[0]
            assert len(ranks) and np.min(np.abs(ranks - q * (n - 1))) <= max(1, 0.01 * n)


def test_curve_documents_round_trip(spark, base):
    cur = compare.duck(base, kq.CURRENT_STORED_CURVES_SQL)
    docs = kq.curve_documents(spark, base).toPandas()
    assert len(docs) == len(cur)
    order = ["TagId", "WeekDay", "Time", "Value", "FittedValue", "ResidualValue", "Threhold1", "Threhold2",
             "RiskIndex", "FittedGoodness", "TriggerTime", "BuildingId", "DeviceId"]
    keys = ["curve", "BuildingId", "TriggerTime", "TagId", "WeekDay", "Time"]
    j = cur.merge(docs, on=keys, suffixes=("", "_d"))
    assert len(j) == len(cur)
    for row in j.itertuples(index=False):
        d = json.loads(row.doc)
        want = [k for k in order if not (k == "WeekDay" and pd.isna(row.WeekDay))]
        assert list(d) == want
        for k in want:
            v = getattr(row, k)
            assert d[k] == (int(v) if k in ("TagId", "WeekDay", "RiskIndex", "DeviceId") else v)


def test_node_rollup_handles_cycles_and_depth(spark):
    rows = [(1, None, 1), (2, 1, 2), (3, 2, 3), (4, 3, 3),      # a chain under a root
            (5, 6, 3), (6, 5, 2),                              # a cycle
            (7, 99, 3)]                                        # parent missing from the table
    h = spark.createDataFrame(rows, "id long, parent_id long, node_type int")
    import tempfile
    folder = tempfile.mkdtemp(prefix="hier-")
    h.withColumn("customer_id", h["id"]).withColumn("name", h["id"].cast("string")) \
        .write.parquet(f"{folder}/hierarchy.parquet")
    got = {r["node_id"]: (r["building_id"], r["root_id"], r["depth"])
           for r in cq.node_building_rollup(spark, folder).collect()}
    assert got[4] == (2, 1, 3) and got[2] == (2, 1, 1) and got[1] == (None, 1, 0)
    assert got[5] == (None, None, None) and got[6] == (None, None, None)
    assert got[7] == (None, 7, 0)
