"""Fetching history through a caller's function, and planning what to fetch next."""

import json

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tidemark.sources.history import GROUP_ROWS, fetch_history, history_scan


def made_up_service():
    """A made-up history service that fails in several ways; built here so that executors get it whole."""

    def service(tag, start, end):
        if tag == 9:
            raise OSError("unreachable")
        if tag == 8:
            return "[{"
        if tag == 7:
            return "[]"
        # It also returns readings that nobody asked for.
        return json.dumps([{"TagId": t, "Time": at, "Value": at / 900} for t in (tag, 5) for at in range(start - 900, end + 900, 900)])

    return service


def test_each_request_is_fetched_once_and_accounted_for(spark, tmp_path):
    asked = [(1, 0, 2700), (1, 0, 2700), (1, 900, 3600), (9, 0, 900), (8, 0, 900), (7, 0, 900), (6, 0, 0)]
    sent = tmp_path / "sent"
    sent.mkdir()
    service = made_up_service()

    def fetch(tag, start, end):
        with open(sent / f"{tag}-{start}-{end}", "a") as log:
            log.write("x")
        return service(tag, start, end)

    requests = spark.createDataFrame(asked, "tag_id long, start_s long, end_s long")
    for run in (1, 2):
        found = fetch_history(requests, lambda r: history_scan(r, fetch), str(tmp_path / "out"))
        assert sorted(tuple(r) for r in found.select("tag_id", "epoch_s", "value", "n_requests").collect()) == [
            (1, 0, 0.0, 1), (1, 900, 1.0, 2), (1, 1800, 2.0, 2), (1, 2700, 3.0, 1)]
        assert {f.name: f.read_text() for f in sent.iterdir()} == {f"{t}-{a}-{b}": "x" * run for t, a, b in asked}
    lost = {r.tag_id: r.reason for r in spark.read.parquet(f"{tmp_path}/out/unanswered").collect()}
    assert lost == {9: "missing", 8: "invalid_json", 7: "empty", 6: "empty"}
    errors = spark.read.parquet(f"{tmp_path}/out/responses").where("error IS NOT NULL").collect()
    assert [r.error for r in errors] == ["OSError: unreachable"]


def plain_backlog(base):
    """Stretches to fetch, by walking along all edges of a tag's ranges."""
    read = lambda t: pd.read_parquet(f"{base}/{t}.parquet")
    wanted, nodes = read("jobs").drop_duplicates(), read("hierarchy").rename(columns={"id": "building_id"})
    typed = set(read("tags").query("type == 2").id) - set(read("readings").tag_id)
    tags = read("device_tags")[["customer_id", "tag_id"]].drop_duplicates()
    tags = tags[tags.tag_id.isin(typed)]
    seconds = lambda days: (pd.to_datetime(days) - pd.Timestamp(0)).dt.days * 86400 - 28800
    need = wanted.merge(nodes[["building_id", "customer_id"]]).merge(tags)
    need = need.assign(a=seconds(need.create_time), b=seconds(need.trigger_time))

    def good(body):
        try:
            found = json.loads(body)
            return isinstance(found, list) and all(isinstance(x, dict) for x in found)
        except (TypeError, ValueError):
            return False

    answers = read("payloads").drop_duplicates("request_id")
    answers = answers.assign(good=[good(b) for b in answers.body])
    rows = []
    for tag, mine in need.groupby("tag_id"):
        have = answers[answers.tag_id == tag]
        done = have[have.good & (have.end_s > have.start_s)]
        edges = sorted({*mine.a, *mine.b, *done.start_s, *done.end_s})
        stretch = None
        for a, b in [*zip(edges, edges[1:]), (None, None)]:
            lacking = a is not None and ((mine.a <= a) & (mine.b >= b)).any() and not ((done.start_s <= a) & (done.end_s >= b)).any()
            if lacking:
                stretch = (stretch[0] if stretch else a, b)
            elif stretch:
                failed = have[~have.good & (have.start_s < stretch[1]) & (have.end_s > stretch[0]) & (have.end_s > have.start_s)]
                rows.append((tag, *stretch, failed.request_id.nunique()))
                stretch = None
    return sorted(rows)


def test_stored_responses_are_read_in_small_groups(spark, tmp_path):
    requests = spark.range(900, numPartitions=1).selectExpr("id AS tag_id", "0L AS start_s", "9L AS end_s")
    found = fetch_history(requests, lambda r: history_scan(r.coalesce(1), lambda *_: '[{"TagId":1,"Time":1,"Value":1}]'), str(tmp_path))
    assert found.count() == 1
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "responses").glob("*.parquet")]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 900 and max(groups) <= GROUP_ROWS
