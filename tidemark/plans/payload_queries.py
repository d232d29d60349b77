"""Queries over raw history-service responses and the unified reading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..operators.readings import series_points
from ..session import run_dir
from ..sources import payloads as pl
from ..sources.tables import read_table


def payload_ingest(spark: SparkSession, base: str, cfg=DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Decode responses into one reading per tag and time from the latest fetch.

    Writes ``quarantine`` (bodies that are NULL or not a JSON array, with the reason) and
    ``readings`` (the decoded table, keyed by tag_id and epoch_s) below ``out_dir``; both are
    overwritten, so a rerun over the same payloads leaves the same tables. Returns the
    decoded table read back.
    """
    out_dir = out_dir or run_dir(spark, "payload_ingest")
    p = read_table(spark, base, "payloads")
    pl.quarantine(p).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    decoded = pl.decode(p).filter(F.col("tag_id").isNotNull() & F.col("epoch_s").isNotNull())
    # Range partitioning on the key samples it, so a tag with most of the rows is spread
    # over several evenly sized, sorted files instead of one writer task.
    (pl.latest_fetch(decoded).repartitionByRange("tag_id", "epoch_s")
     .sortWithinPartitions("tag_id", "epoch_s")
     .write.mode("overwrite").parquet(f"{out_dir}/readings"))
    return spark.read.parquet(f"{out_dir}/readings")


PAYLOAD_INGEST_SQL = """
WITH p AS (SELECT DISTINCT * FROM payloads WHERE body IS NOT NULL AND json_array_length(body) IS NOT NULL),
a AS (SELECT request_id, fetched_at,
             from_json(body, '[{"TagId":"BIGINT","Time":"BIGINT","Value":"JSON"}]') AS arr FROM p),
u AS (SELECT request_id, fetched_at, unnest(range(len(arr))) AS position, unnest(arr) AS el FROM a),
e AS (SELECT request_id, fetched_at, position, el.TagId AS tag_id, el.Time AS epoch_s,
             TRY_CAST(json_extract_string(el.Value, '$') AS DOUBLE) AS value FROM u)
SELECT tag_id, epoch_s, arg_max(value, (fetched_at, request_id, position)) AS value,
       arg_max(request_id, (fetched_at, request_id, position)) AS request_id, max(fetched_at) AS fetched_at
FROM e WHERE tag_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY 1, 2
"""


def unified_readings(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """One value per tag and time: landed readings first, else the latest fetch with a value."""
    landed = series_points(read_table(spark, base, "readings")).select(
        "tag_id", "epoch_s", F.col("value").alias("_r"))
    p = read_table(spark, base, "payloads")
    fetched = pl.latest_fetch(pl.decode(p).filter(F.col("tag_id").isNotNull() & F.col("epoch_s").isNotNull()),
                              with_value_only=True).select("tag_id", "epoch_s", F.col("value").alias("_p"))
    return (landed.join(fetched, ["tag_id", "epoch_s"], "full_outer")
            .select("tag_id", "epoch_s", F.coalesce("_r", "_p").alias("value"),
                    F.when(F.col("_r").isNotNull(), F.lit("readings")).otherwise(F.lit("payloads")).alias("source")))


UNIFIED_READINGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payloads WHERE body IS NOT NULL AND json_array_length(body) IS NOT NULL),
a AS (SELECT request_id, fetched_at,
             from_json(body, '[{"TagId":"BIGINT","Time":"BIGINT","Value":"JSON"}]') AS arr FROM p),
u AS (SELECT request_id, fetched_at, unnest(range(len(arr))) AS position, unnest(arr) AS el FROM a),
e AS (SELECT request_id, fetched_at, position, el.TagId AS tag_id, el.Time AS epoch_s,
             TRY_CAST(json_extract_string(el.Value, '$') AS DOUBLE) AS value FROM u),
pv AS (SELECT tag_id, epoch_s, arg_max(value, (fetched_at, request_id, position)) AS value FROM e
       WHERE value IS NOT NULL AND tag_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY 1, 2),
rv AS (SELECT tag_id, epoch_s, avg(value) AS value FROM readings
       WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
SELECT coalesce(rv.tag_id, pv.tag_id) AS tag_id, coalesce(rv.epoch_s, pv.epoch_s) AS epoch_s,
       coalesce(rv.value, pv.value) AS value, CASE WHEN rv.value IS NOT NULL THEN 'readings' ELSE 'payloads' END AS source
FROM rv FULL OUTER JOIN pv ON rv.tag_id = pv.tag_id AND rv.epoch_s = pv.epoch_s
"""

# Width of the time buckets the overlap join matches ranges in; a range meets only payloads
# of the same tag in the buckets it covers.
OVERLAP_BUCKET_S = 7 * 86400


def refetched_ranges(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Overlapping fetches of the same tag, earlier and later by (fetched_at, request_id).

    A range join: each payload is replicated into the fixed-width time buckets its range
    covers, pairs are matched on (tag, bucket), and a pair is kept only in the bucket where
    its intersection starts, so no tag's payloads are paired wholesale. Bodies are compared by
    their MD5 digests, so no body is shuffled.
    """
    w = OVERLAP_BUCKET_S
    p = pl.payload_headers(read_table(spark, base, "payloads"))
    p = p.filter(F.col("end_s") > F.col("start_s"))
    b = p.withColumn("_bk", F.explode(F.sequence(F.floor(F.col("start_s") / w).cast("bigint"),
                                                 F.floor((F.col("end_s") - 1) / w).cast("bigint"))))
    a, c = b.alias("a"), b.alias("c")
    lo = F.greatest(F.col("a.start_s"), F.col("c.start_s"))
    hi = F.least(F.col("a.end_s"), F.col("c.end_s"))
    earlier = F.struct(F.col("a.fetched_at"), F.col("a.request_id")) < F.struct(F.col("c.fetched_at"), F.col("c.request_id"))
    pairs = (a.join(c, (F.col("a.tag_id") == F.col("c.tag_id")) & (F.col("a._bk") == F.col("c._bk")))
             .filter(earlier & (lo < hi) & (F.floor(lo / w).cast("bigint") == F.col("a._bk"))))
    return pairs.select(
        F.col("a.tag_id").alias("tag_id"), F.col("a.request_id").alias("earlier_request"),
        F.col("c.request_id").alias("later_request"), (hi - lo).alias("overlap_s"),
        F.coalesce(F.col("a.body_md5") == F.col("c.body_md5"), F.lit(False)).alias("same_body"))


REFETCHED_RANGES_SQL = """
WITH p AS (SELECT DISTINCT * FROM payloads)
SELECT a.tag_id, a.request_id AS earlier_request, c.request_id AS later_request,
       least(a.end_s, c.end_s) - greatest(a.start_s, c.start_s) AS overlap_s,
       coalesce(a.body = c.body, false) AS same_body
FROM p a JOIN p c ON a.tag_id = c.tag_id AND (a.fetched_at, a.request_id) < (c.fetched_at, c.request_id)
 AND greatest(a.start_s, c.start_s) < least(a.end_s, c.end_s)
"""


def payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Responses that cannot be decoded, once per request, with the reason and their number of rows.

    Bodies are judged where they are read; only the rejected ones are grouped.
    """
    columns = ["request_id", "tag_id", "start_s", "end_s", "fetched_at", "body"]
    rows = read_table(spark, base, "payloads").select(*columns, pl.refused().alias("reason"))
    return rows.where("reason IS NOT NULL").groupBy(*columns, "reason").agg(F.count("*").alias("n_rows"))
