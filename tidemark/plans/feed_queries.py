"""Queries over the landed reading feed: local time, cleaning, quality and simple profiles.

A reading is usable when its value is neither NULL nor NaN. A tag's points are its distinct
measurement times with a usable value, repeats averaged. Local time is the site's fixed offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions import timecols as tc
from ..functions.scoring import is_usable, nan_to_null
from ..operators import catalog as cat
from ..operators.readings import series_points, usable_readings
from ..operators.series import exact_percentiles, previous_in_series
from ..operators.joins import bounded_broadcast
from ..session import run_dir
from ..sources.tables import read_table


def _readings(spark, base):
    return read_table(spark, base, "readings")


def local_readings(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Every reading with local wall-clock time and calendar parts; NaN becomes NULL."""
    o = cfg.utc_offset_s
    wd = tc.local_weekday("epoch_s", o)
    return _readings(spark, base).select(
        "tag_id", "epoch_s", tc.epoch_to_local("epoch_s", o).alias("ts"),
        nan_to_null("value").alias("value"), tc.local_date("epoch_s", o).alias("day"),
        tc.local_hour("epoch_s", o).alias("hour"), tc.local_minute("epoch_s", o).alias("minute"),
        wd.alias("weekday"), (wd < 5).alias("workday"),
        tc.time_of_day("epoch_s", o).alias("time_of_day"))


LOCAL_READINGS_SQL = """
SELECT tag_id, epoch_s, make_timestamp((epoch_s + 28800) * 1000000) AS ts,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
       hour(make_timestamp((epoch_s + 28800) * 1000000)) AS hour,
       minute(make_timestamp((epoch_s + 28800) * 1000000)) AS minute,
       isodow(make_timestamp((epoch_s + 28800) * 1000000)) - 1 AS weekday,
       isodow(make_timestamp((epoch_s + 28800) * 1000000)) - 1 < 5 AS workday,
       strftime(make_timestamp((epoch_s + 28800) * 1000000), '%H:%M:%S') AS time_of_day
FROM readings
"""


def complete_readings(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Usable readings of named type-2 catalog tags, one averaged row per tag and time."""
    catalog = cat.typed_catalog(read_table(spark, base, "device_tags"),
                                read_table(spark, base, "tags"), cfg, named_only=True)
    catalog = bounded_broadcast(catalog)
    r = _readings(spark, base).join(catalog.select("tag_id"), "tag_id", "left_semi")
    pts = series_points(r, ["tag_id"])
    return pts.join(catalog, "tag_id").select(
        "customer_id", "device_id", "name", "tag_id", "epoch_s", "value", "n")


COMPLETE_READINGS_SQL = """
WITH c AS (SELECT DISTINCT customer_id, device_id, name, tag_id FROM device_tags
           WHERE name IS NOT NULL AND tag_id IN (SELECT id FROM tags WHERE type = 2))
SELECT c.customer_id, c.device_id, c.name, r.tag_id, r.epoch_s, avg(r.value) AS value, count(*) AS n
FROM readings r JOIN c USING (tag_id)
WHERE r.value IS NOT NULL AND NOT isnan(r.value)
GROUP BY ALL
"""


def reading_corrections(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Measurement times re-sent with a different value: first and last version."""
    r = usable_readings(_readings(spark, base))
    first = F.min(F.struct("received_at", "value"))
    last = F.max(F.struct("received_at", "value"))
    return (r.groupBy("tag_id", "epoch_s")
            .agg(F.countDistinct("value").alias("n_values"), first.alias("_f"), last.alias("_l"))
            .filter(F.col("n_values") >= 2)
            .select("tag_id", "epoch_s", "n_values", F.col("_f.value").alias("first_value"),
                    F.col("_l.value").alias("last_value"),
                    F.col("_f.received_at").alias("first_received"),
                    F.col("_l.received_at").alias("last_received")))


READING_CORRECTIONS_SQL = """
SELECT tag_id, epoch_s, count(DISTINCT value) AS n_values,
       arg_min(value, (received_at, value)) AS first_value,
       arg_max(value, (received_at, value)) AS last_value,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""


def _delay_micros() -> F.Column:
    return F.unix_micros("received_at") - F.col("epoch_s") * 1000000


def late_readings(spark: SparkSession, base: str, cfg=DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Readings that landed more than a day after measurement, quarantined apart from the rest.

    Only the late rows are written, and read back as the result, which may be empty.
    """
    late = _delay_micros() > cfg.late_after_s * 1000000
    rows = _readings(spark, base).where(late).select(
        "tag_id", "epoch_s", nan_to_null("value").alias("value"), "received_at",
        F.expr("(unix_micros(received_at) - epoch_s * 1000000) div 1000000").alias("delay_s"))
    out_dir = out_dir or run_dir(spark, "late_readings")
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


LATE_READINGS_SQL = """
SELECT tag_id, epoch_s, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at,
       CAST(floor((epoch_us(received_at) - epoch_s * 1000000) / 1000000) AS BIGINT) AS delay_s
FROM readings WHERE epoch_us(received_at) - epoch_s * 1000000 > 86400000000
"""


def tag_data_quality(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Per-tag health of the landed feed.

    The feed is hash-partitioned once on (tag, time); exact-row, per-time and per-tag
    aggregations then run without further shuffles of the raw rows.
    """
    r = _readings(spark, base).select("tag_id", "epoch_s", "value", "received_at")
    usable = is_usable("value")
    rows = (r.repartition("tag_id", "epoch_s")
            .groupBy("tag_id", "epoch_s", "value", "received_at")
            .agg(F.count(F.lit(1)).alias("c")))
    per_time = rows.groupBy("tag_id", "epoch_s").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.isnan("value"), F.col("c")).otherwise(0)).alias("n_nan"),
        F.sum(F.when(_delay_micros() > cfg.late_after_s * 1000000, F.col("c")).otherwise(0)).alias("n_late"),
        F.size(F.collect_set(F.when(usable, F.col("value")))).alias("n_values"))
    listed = read_table(spark, base, "device_tags").select("tag_id").distinct().withColumn("_cat", F.lit(True))
    q = per_time.groupBy("tag_id").agg(
        F.sum("c").alias("n_rows"), F.sum("n_null").alias("n_null"), F.sum("n_nan").alias("n_nan"),
        (F.sum("c") - F.sum("distinct_rows")).alias("n_exact_repeats"),
        F.count(F.lit(1)).alias("n_epochs"),
        F.count(F.when(F.col("n_values") >= 2, 1)).alias("n_corrected"),
        F.sum("n_late").alias("n_late"),
        F.sum(F.when(F.pmod("epoch_s", F.lit(cfg.slot_s)) != 0, F.col("c")).otherwise(0)).alias("n_off_grid"),
        F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"))
    return (q.join(listed, "tag_id", "left")
            .withColumn("catalogued", F.coalesce("_cat", F.lit(False))).drop("_cat"))


TAG_DATA_QUALITY_SQL = """
WITH d AS (SELECT tag_id, count(*) AS nd FROM (SELECT DISTINCT tag_id, epoch_s, value, received_at FROM readings) GROUP BY 1),
c AS (SELECT tag_id, count(*) AS nc FROM (SELECT tag_id, epoch_s FROM readings
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2) GROUP BY 1),
a AS (SELECT tag_id, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
             count(*) FILTER (WHERE isnan(value)) AS n_nan, count(DISTINCT epoch_s) AS n_epochs,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_s * 1000000 > 86400000000) AS n_late,
             count(*) FILTER (WHERE epoch_s % 900 <> 0) AS n_off_grid,
             min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
      FROM readings GROUP BY 1)
SELECT a.tag_id, a.n_rows, a.n_null, a.n_nan, a.n_rows - d.nd AS n_exact_repeats, a.n_epochs,
       coalesce(c.nc, 0) AS n_corrected, a.n_late, a.n_off_grid, a.first_epoch_s, a.last_epoch_s,
       a.tag_id IN (SELECT tag_id FROM device_tags) AS catalogued
FROM a JOIN d USING (tag_id) LEFT JOIN c USING (tag_id)
"""


def feed_gaps(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Stretches of more than an hour without a usable reading, per tag."""
    times = usable_readings(_readings(spark, base)).select("tag_id", "epoch_s").distinct()
    with_prev = previous_in_series(times, ["tag_id"], "epoch_s", 86400, out="gap_start_s")
    gap = F.col("epoch_s") - F.col("gap_start_s")
    return (with_prev.filter(gap > cfg.gap_after_s)
            .select("tag_id", "gap_start_s", F.col("epoch_s").alias("gap_end_s"), gap.alias("gap_s"),
                    (F.floor(gap / cfg.slot_s) - 1).cast("bigint").alias("missing_slots")))


FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT tag_id, epoch_s FROM readings WHERE value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT tag_id, lag(epoch_s) OVER (PARTITION BY tag_id ORDER BY epoch_s) AS gap_start_s,
             epoch_s AS gap_end_s FROM t)
SELECT tag_id, gap_start_s, gap_end_s, gap_end_s - gap_start_s AS gap_s,
       CAST(floor((gap_end_s - gap_start_s) / 900) AS BIGINT) - 1 AS missing_slots
FROM p WHERE gap_end_s - gap_start_s > 3600
"""


def daily_slot_coverage(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Per tag and local day, the share of the day's 15-minute slots with a usable reading."""
    o = cfg.utc_offset_s
    per_day = 86400 // cfg.slot_s
    r = usable_readings(_readings(spark, base)).select(
        "tag_id", tc.local_date("epoch_s", o).alias("day"), tc.slot_of_day("epoch_s", cfg.slot_s, o).alias("slot"))
    return (r.groupBy("tag_id", "day")
            .agg(F.countDistinct("slot").alias("n_slots"), F.count(F.lit(1)).alias("n_rows"))
            .select("tag_id", "day", "n_slots", (F.col("n_slots") / per_day).alias("coverage"), "n_rows"))


DAILY_SLOT_COVERAGE_SQL = """
SELECT tag_id, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day,
       count(DISTINCT ((epoch_s + 28800) % 86400) // 900) AS n_slots,
       count(DISTINCT ((epoch_s + 28800) % 86400) // 900) / 96 AS coverage, count(*) AS n_rows
FROM readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""

# The series and week inspected by the lookup: one tag, local 2024-01-01 to 2024-01-08.
LOOKUP_TAG_ID = 89999999001
LOOKUP_START_S = 1704038400
LOOKUP_END_S = 1704643200


def tag_history_lookup(spark: SparkSession, base: str, cfg=DEFAULT, tag_id: int = LOOKUP_TAG_ID,
                       start_s: int = LOOKUP_START_S, end_s: int = LOOKUP_END_S) -> DataFrame:
    """Usable history of one tag over an epoch range; the filters reach the Parquet scan."""
    r = _readings(spark, base).filter(
        (F.col("tag_id") == tag_id) & (F.col("epoch_s") >= start_s) & (F.col("epoch_s") < end_s))
    return series_points(r).select(
        "tag_id", "epoch_s", tc.epoch_to_local("epoch_s", cfg.utc_offset_s).alias("ts"), "value", "n")


TAG_HISTORY_LOOKUP_SQL = """
SELECT tag_id, epoch_s, make_timestamp((epoch_s + 28800) * 1000000) AS ts, avg(value) AS value, count(*) AS n
FROM readings WHERE tag_id = 89999999001 AND epoch_s >= 1704038400 AND epoch_s < 1704643200
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2
"""


def _profile(spark, base, weekly, cfg):
    o = cfg.utc_offset_s
    pts = series_points(_readings(spark, base)).withColumn("Time", tc.time_of_day("epoch_s", o))
    slots = ["Time"]
    if weekly:
        pts = pts.withColumn("WeekDay", tc.local_weekday("epoch_s", o))
        slots = ["WeekDay", "Time"]
    return (pts.groupBy("tag_id", *slots)
            .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_points")))


def typical_day_profile(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Mean usable value of each tag per local time of day, without a model."""
    return _profile(spark, base, False, cfg)


def typical_week_profile(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Mean usable value of each tag per weekday and local time of day, without a model."""
    return _profile(spark, base, True, cfg)


_POINTS_SQL = """
WITH pts AS (SELECT tag_id, epoch_s, avg(value) AS value FROM readings
             WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2)
"""

TYPICAL_DAY_PROFILE_SQL = _POINTS_SQL + """
SELECT tag_id, strftime(make_timestamp((epoch_s + 28800) * 1000000), '%H:%M:%S') AS Time,
       avg(value) AS mean_value, count(*) AS n_points
FROM pts GROUP BY 1, 2
"""

TYPICAL_WEEK_PROFILE_SQL = _POINTS_SQL + """
SELECT tag_id, CAST(isodow(make_timestamp((epoch_s + 28800) * 1000000)) - 1 AS INTEGER) AS WeekDay,
       strftime(make_timestamp((epoch_s + 28800) * 1000000), '%H:%M:%S') AS Time,
       avg(value) AS mean_value, count(*) AS n_points
FROM pts GROUP BY 1, 2, 3
"""


def value_percentile_thresholds(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Exact 75th and 90th percentile of each tag's point values (skew-safe selection)."""
    pts = series_points(_readings(spark, base))
    q1, q2 = cfg.risk_quantiles
    return exact_percentiles(pts, ["tag_id"], "value", [q1, q2], ["p75", "p90"]).select(
        "tag_id", F.col("n_values").alias("n_points"), "p75", "p90")


VALUE_PERCENTILE_THRESHOLDS_SQL = _POINTS_SQL + """
SELECT tag_id, count(*) AS n_points, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.9) AS p90
FROM pts GROUP BY 1
"""


def constant_tags(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Tags whose usable values never change (dead or stuck sensors)."""
    listed = read_table(spark, base, "device_tags").select("tag_id").distinct().withColumn("_cat", F.lit(True))
    r = usable_readings(_readings(spark, base))
    return (r.groupBy("tag_id")
            .agg(F.min("value").alias("constant_value"), F.max("value").alias("_max"),
                 F.count(F.lit(1)).alias("n_rows"), F.countDistinct("epoch_s").alias("n_epochs"))
            .filter(F.col("constant_value") == F.col("_max"))
            .join(listed, "tag_id", "left")
            .select("tag_id", "constant_value", "n_rows", "n_epochs",
                    F.coalesce("_cat", F.lit(False)).alias("catalogued")))


CONSTANT_TAGS_SQL = """
SELECT tag_id, min(value) AS constant_value, count(*) AS n_rows, count(DISTINCT epoch_s) AS n_epochs,
       tag_id IN (SELECT tag_id FROM device_tags) AS catalogued
FROM readings WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY 1 HAVING min(value) = max(value)
"""


def approx_value_quantiles(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Approximate median and 95th percentile of usable values per tag, from a sketch."""
    r = usable_readings(_readings(spark, base))
    return (r.groupBy("tag_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
                 F.percentile_approx("value", [0.5, 0.95], 10000).alias("_q"),
                 F.max("value").alias("max_value"))
            .select("tag_id", "n", "min_value", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    "max_value"))


def approx_distinct_epochs(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Per device, exact usable row count and a HyperLogLog estimate of distinct times."""
    dev = read_table(spark, base, "device_tags").select("device_id", "tag_id").distinct()
    r = usable_readings(_readings(spark, base)).select("tag_id", "epoch_s")
    return (r.join(bounded_broadcast(dev), "tag_id")
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("epoch_s", 0.01).alias("n_epochs_est")))
