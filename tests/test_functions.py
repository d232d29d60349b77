"""Scalar expressions: name normalisation, local time, risk levels, percentiles, payloads."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.names import normalise_channel
from tidemark.functions.scoring import risk_index
from tidemark.functions.timecols import calendar_columns, epoch_to_local, time_of_day
from tidemark.operators.series import exact_percentiles, previous_in_series


@pytest.mark.parametrize("name,channel", [
    ("1#负载率(%)", "负载率"), ("温度，柜内", "温度 柜内"), ("Temp_01", ""), ("进线 2 电流", "进线  电流"),
    ("电流谐波（A相）", "电流谐波 相"), ("　湿度　", "湿度"), ('A"相', '"相'), ("B相电压", "相电压"),
])
def test_normalise_channel(spark, name, channel):
    assert spark.createDataFrame([(name,)], "n string").select(normalise_channel("n")).first()[0] == channel


def test_local_time_and_calendar(spark):
    # 2024-01-01 00:00 local (UTC+8) is a Monday.
    df = spark.createDataFrame([(1704038400 + 3 * 3600 + 15 * 60 + 7,)], "epoch_s long")
    r = df.select(epoch_to_local("epoch_s").cast("string").alias("ts"), time_of_day("epoch_s").alias("t"),
                  *[c.alias(k) for k, c in calendar_columns("epoch_s").items()]).first()
    assert r["ts"] == "2024-01-01 03:15:07" and r["t"] == "03:15:07"
    assert (r["month"], r["day"], r["hour"], r["minute"], r["weekday"], r["workday"]) == (1, 1, 3, 15, 0, 1)


def test_risk_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(4.9,), (5.0,), (6.8,), (7.0,)], "x double")
    assert [r[0] for r in df.select(risk_index("x", F.lit(5.0), F.lit(6.8))).collect()] == [0, 1, 2, 2]
    same = spark.createDataFrame([(5.0,)], "x double").select(risk_index("x", F.lit(5.0), F.lit(5.0))).first()[0]
    assert same == 2


def test_exact_percentiles(spark):
    df = spark.createDataFrame([(1, v) for v in (1.0, 2.0, 4.0, 8.0)] + [(2, 3.0)], "k long, v double")
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", [0.75, 0.9], ["p75", "p90"]).collect()}
    assert got[1]["p75"] == pytest.approx(5.0) and got[1]["p90"] == pytest.approx(6.8)
    assert got[2]["p75"] == 3.0 and got[2]["n_values"] == 1


def test_previous_in_series_crosses_buckets(spark):
    df = spark.createDataFrame([(1, t) for t in (10, 20, 200, 1000, 1001)], "k long, t long")
    got = sorted((r["t"], r["prev"]) for r in previous_in_series(df, ["k"], "t", 100).collect())
    assert got == [(10, None), (20, 10), (200, 20), (1000, 200), (1001, 1000)]
