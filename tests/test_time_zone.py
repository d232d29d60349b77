"""Results must not depend on the session time zone: sites keep a fixed offset from UTC."""

import pytest

import compare
from tidemark.plans import catalog_queries as cq
from tidemark.plans import feed_queries as fq


@pytest.mark.parametrize("mod,query", [(fq, "local_readings"), (fq, "daily_slot_coverage"),
                                       
                                       (cq, "job_windows")])
def test_other_session_zone_gives_same_rows(spark, data_dir, mod, query):
    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        compare.assert_same(getattr(mod, query)(spark, base), base, getattr(mod, query.upper() + "_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
