"""Bodies and curves here are made up for the tests."""

import json
from datetime import datetime

import pyarrow as pa

from tidemark.plans import feed_queries, payload_queries

GOOD = '[{"TagId":1,"Time":10,"Value":"1.5"},{"TagId":1,"Time":20,"Value":"12f"},{"TagId":1,"Time":30,"Value":"NaN"}]'
BODIES = {1: GOOD, 2: GOOD + "garbage", 3: '[{"TagId":1,"Time":40,"Value":2}, 7]', 4: None, 5: '{"TagId":1}', 6: "[]",
          7: "[{'TagId':1}]", 9: '[{"TagId":1,"Time":5,"Value":1}],"x":4', 10: "[{'TagId':1,'Time':6,'Value':1}]", 8: '[{"TagId":1,"Time":99,"Value":-3e1}]'}


def payload_rows(spark):
    now = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, 1, 0, 50, now, b) for i, b in BODIES.items()],
                                 "request_id long, tag_id long, start_s long, end_s long, fetched_at timestamp, body string")


def test_quarantine_names_reasons(spark, tmp_path):
    rows = payload_rows(spark)
    rows.union(rows.where("request_id = 2")).write.parquet(f"{tmp_path}/payloads.parquet")
    found = {r.request_id: (r.reason, r.n_rows) for r in payload_queries.payload_quarantine(spark, str(tmp_path)).collect()}
    assert found == {2: ("invalid_json", 2), 3: ("not_readings", 1), 4: ("missing", 1), 5: ("not_readings", 1),
                     7: ("invalid_json", 1), 9: ("invalid_json", 1), 10: ("invalid_json", 1)}


def test_no_late_reading_gives_an_empty_result(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1704067200, 1.0, datetime(2024, 1, 1, 0, 5))],
                                 "tag_id long, epoch_s long, value double, received_at timestamp")
    rows.write.parquet(f"{tmp_path}/readings.parquet")
    assert feed_queries.late_readings(spark, str(tmp_path)).count() == 0
