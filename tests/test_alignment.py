"""Alignment, masking and grading rules on small hand-built devices."""

import pytest
from pyspark.sql import functions as F

LOAD, IMBALANCE = "负载率", "三相电流不平衡"


@pytest.mark.parametrize("how", ["inner", "left"])
def test_attached_facts_do_not_depend_on_broadcasts(spark, how):
    from tidemark.operators.joins import attach
    rows = spark.createDataFrame([(k % 4, t) for k in range(8) for t in range(50)], "k int, t int")
    facts = spark.createDataFrame([(0, "a"), (1, "b"), (9, "c")], "k int, name string")
    few, many = (attach(rows, facts, ["k"], "t", how, max_rows=n) for n in (10, 0))
    assert few.columns == many.columns and sorted(few.collect(), key=str) == sorted(many.collect(), key=str)
    assert few.count() == (200 if how == "inner" else 400)
    # Beyond the bound the large side is exchanged by key and part, never by key alone.
    assert "hashpartitioning(k" not in few._jdf.queryExecution().toString().split("== Physical")[1]
