"""A task's share of the readings stays the same when the table grows. The readings are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tidemark import session
from tidemark.config import DEFAULT
from tidemark.operators.baseline import CONST_IDX, DIM, gram_statistics, with_calendar
from tidemark.operators.split import _last_test_points, split_digest, split_in_place, split_points, split_readings
from tidemark.plans import catalog_queries


@pytest.fixture
def readings(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    return spark.range(6000).selectExpr("id % 40 AS tag_id", "1700000000 + id * 900 AS epoch_s", "id % 7 + 0.5D AS value",
                                        "timestamp_seconds(1700000000 + id * 900) AS received_at")


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("split", [split_readings, split_points])
def test_split_deals_out_a_long_table(readings, split):
    found = split(readings.select("tag_id", "epoch_s", "value"))
    assert found.count() == 6000 and largest_part(found) <= 2000


def test_split_in_place_equals_the_ranked_split(spark):
    # Series of 1 to 3,000 points.
    points = spark.range(9000).selectExpr("CASE WHEN id < 40 THEN floor(sqrt(id)) ELSE 10 + id % 3 END AS tag_id",
                                          "1700000000 + id * 60 AS epoch_s", "id % 7 + 0.5D AS value")
    sizes = points.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("center"))
    columns = ["tag_id", "epoch_s", "value", "n_points", "is_train"]
    found, ranked = (df.select(*columns) for df in (split_in_place(points, sizes), split_points(points)))
    assert found.count() == 9000 and found.exceptAll(ranked).isEmpty()
    digest = split_digest()
    far = _last_test_points(points, sizes, ["tag_id"], "epoch_s", digest, DEFAULT.test_share, float("inf"))
    near = _last_test_points(points, sizes, ["tag_id"], "epoch_s", digest, DEFAULT.test_share, 6.0)
    assert far.count() == sizes.count() and far.exceptAll(near).isEmpty()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_deal_out_a_long_table(spark, data_dir, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    assert "REPARTITION_BY_NUM" in plan(catalog_queries.window_readings(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("tags", [3, 500])  # few long series, and many short ones
def test_a_point_is_summed_without_a_row_for_each_pair_of_levels(readings, tags):
    points = with_calendar(readings.selectExpr(f"epoch_s div 900 % {tags} AS tag_id", "epoch_s", "value", "3.0D AS center"))
    sums = gram_statistics(points, ["tag_id"])
    assert "Generate" not in plan(sums)
    hour, minute, constant = F.col("hour") + 44, F.col("minute") + 68, F.lit(CONST_IDX)
    for i, j in ((hour, minute), (minute, constant), (constant, constant)):
        y = F.sum(F.col("value") - 3) if j is constant else F.lit(0.0)
        want = points.groupBy("tag_id", (i * DIM + j).alias("pair")).agg(F.count(F.lit(1)).alias("cnt"), y.alias("ysum"))
        found = sums.select("tag_id", "pair", "cnt", "ysum")
        assert want.count() and want.exceptAll(found).isEmpty()
