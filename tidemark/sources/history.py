"""Fetch readings from a history service on the executors and land them for the risk jobs.

A request is a tag and an epoch range. ``history_scan`` hands the distinct requests to the
executors in Arrow batches and calls a caller-supplied ``fetch(tag_id, start_s, end_s) -> body``
for each. The endpoint, credentials and retry policy belong to ``fetch``. ``fetch_history`` stores
the responses before it reads them, so that no request is sent again for each use of its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .payloads import latest_fetch, parsed

# A reader holds up to a row group of bodies at once, and a body may have some 100 KB.
GROUP_ROWS = 256
REQUEST = ["tag_id", "start_s", "end_s"]
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("start_s", T.LongType()),
    T.StructField("end_s", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def history_scan(requests: DataFrame, fetch: Callable[[int, int, int], str | None]) -> DataFrame:
    """One response row per distinct request; a failed fetch has a NULL body and its ``error``."""
    distinct = (requests.select(*REQUEST).distinct()
                .withColumn("request_id", F.xxhash64(*REQUEST)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers = []
            for tag, lo, hi in zip(b["tag_id"], b["start_s"], b["end_s"]):
                try:
                    body, error = fetch(int(tag), int(lo), int(hi)), None
                except Exception as failure:  # whatever a caller's client raises is an outcome
                    body, error = None, f"{type(failure).__name__}: {failure}"
                answers.append((pd.Timestamp.now(tz="UTC"), body, error))
            yield pd.concat([b, pd.DataFrame(answers, columns=["fetched_at", "body", "error"], index=b.index)], axis=1)

    return distinct.select("request_id", *REQUEST).mapInPandas(run, PAYLOAD_SCHEMA)


def fetch_history(requests: DataFrame, call: Callable[[DataFrame], DataFrame], out_dir: str) -> DataFrame:
    """Fetch each distinct request once and write what came back below ``out_dir``.

    ``call`` turns requests into responses of ``PAYLOAD_SCHEMA``, such as ``lambda r: history_scan(r,
    fetch)``; a request may have several responses, of which the latest counts. Written are:

    - ``responses``: the responses as they came;
    - ``unanswered``: requests that brought no reading, with the reason: no_response, missing,
      invalid_json, not_readings or empty;
    - ``readings.parquet``: tag_id, epoch_s, value, received_at and n_requests, the number of distinct
      requests whose range holds the reading. The risk jobs take this folder as ``history_dir``.

    All three are replaced, so a rerun that gets the same answers leaves the same readings.
    """
    spark = requests.sparkSession
    asked = requests.select(*REQUEST).distinct()
    call(asked).write.mode("overwrite").option("parquet.block.row.count.limit", GROUP_ROWS).parquet(f"{out_dir}/responses")
    responses = spark.read.parquet(f"{out_dir}/responses")

    own = F.filter("p.readings", lambda r: (r.tag_id == F.col("tag_id")) & (r.epoch_s >= F.col("start_s"))
                   & (r.epoch_s < F.col("end_s")))
    read = responses.select("request_id", *REQUEST, "fetched_at", parsed().alias("p")) \
        .select("request_id", *REQUEST, "fetched_at", "p.reason", own.alias("own"))
    outcome = read.groupBy(*REQUEST).agg(
        F.sum(F.coalesce(F.size("own"), F.lit(0))).alias("n"), F.max_by(F.coalesce("reason", F.lit("empty")), "fetched_at").alias("reason"))
    (asked.join(outcome, REQUEST, "left").filter(F.coalesce("n", F.lit(0)) == 0)
     .select(*REQUEST, F.coalesce("reason", F.lit("no_response")).alias("reason"))
     .write.mode("overwrite").parquet(f"{out_dir}/unanswered"))

    elements = read.select("request_id", "start_s", "end_s", "fetched_at", F.posexplode("own").alias("position", "e")) \
        .select("request_id", "start_s", "end_s", "fetched_at", "position", "e.*")
    # Range partitioning samples the keys, so a tag with most of the readings fills several files.
    (latest_fetch(elements, n_requests=F.size(F.collect_set(F.struct("start_s", "end_s"))).cast("long"))
     .select("tag_id", "epoch_s", "value", F.col("fetched_at").alias("received_at"), "n_requests")
     .repartitionByRange("tag_id", "epoch_s").sortWithinPartitions("tag_id", "epoch_s")
     .write.mode("overwrite").parquet(f"{out_dir}/readings.parquet"))
    return spark.read.parquet(f"{out_dir}/readings.parquet")
