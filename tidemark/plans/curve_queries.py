"""Queries over the stored risk curves written by earlier runs.

A partition is (curve, BuildingId, TriggerTime) and a run's rows share ``written_at``. The
current state keeps, per partition, only the rows of its latest run, with the repeats of an
interrupted rewrite removed, as if each run had replaced its partition whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.scoring import risk_index
from ..functions.timecols import time_of_day
from ..operators.joins import bounded_broadcast
from ..operators.readings import series_points
from ..operators.stretches import episodes
from ..session import run_dir
from ..sources import sinks
from ..sources.tables import read_table

PART = ["curve", "BuildingId", "TriggerTime"]
SLOT = ["WeekDay", "Time"]


def current_curves(stored: DataFrame) -> DataFrame:
    """Latest run per partition, exact repeats once (per-partition maxima are a tiny table)."""
    latest = stored.groupBy(*PART).agg(F.max("written_at").alias("written_at"))
    return stored.join(latest, [*PART, "written_at"], "left_semi").select(*sinks.CURVE_COLUMNS).distinct()


_CURRENT_SQL = """
WITH s AS (SELECT DISTINCT * FROM stored_curves),
cur AS (SELECT s.* FROM s JOIN (SELECT curve, BuildingId, TriggerTime, max(written_at) AS w FROM s GROUP BY 1, 2, 3) m
        ON s.curve = m.curve AND s.BuildingId = m.BuildingId AND s.TriggerTime = m.TriggerTime AND s.written_at = m.w)
"""


def _stored(spark, base):
    return read_table(spark, base, "stored_curves")


def current_stored_curves(spark: SparkSession, base: str, cfg=DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Current curve rows, written partitioned by curve, building and trigger date.

    The write replaces only the partitions present, so a rerun leaves the same rows.
    """
    out_dir = out_dir or run_dir(spark, "current_stored_curves")
    sinks.replace_partitions(current_curves(_stored(spark, base)), out_dir)
    return sinks.read_curves(spark, out_dir)


CURRENT_STORED_CURVES_SQL = _CURRENT_SQL + "SELECT * FROM cur"


def curve_documents(spark: SparkSession, base: str, cfg=DEFAULT, out_dir: str | None = None) -> DataFrame:
    """One flat JSON document per current curve row, written as JSON lines per curve."""
    docs = sinks.to_documents(current_curves(_stored(spark, base))).select(
        *PART, "TagId", "WeekDay", "Time", "doc")
    out_dir = out_dir or run_dir(spark, "curve_documents")
    sinks.write_documents(docs, out_dir)
    return docs


def regrade_stored_curves(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Each distinct stored row's risk index recomputed from its residual and thresholds."""
    s = _stored(spark, base).distinct()
    exp = risk_index("ResidualValue", "Threhold1", "Threhold2")
    return s.select(*PART, "TagId", *SLOT, "written_at", "RiskIndex", exp.alias("expected_risk"),
                    (F.col("RiskIndex") == exp).alias("agrees"))


REGRADE_STORED_CURVES_SQL = """
SELECT curve, BuildingId, TriggerTime, TagId, WeekDay, Time, written_at, RiskIndex,
       CAST((ResidualValue >= Threhold1) AS INTEGER) + CAST((ResidualValue >= Threhold2) AS INTEGER) AS expected_risk,
       RiskIndex = CAST((ResidualValue >= Threhold1) AS INTEGER) + CAST((ResidualValue >= Threhold2) AS INTEGER) AS agrees
FROM (SELECT DISTINCT * FROM stored_curves)
"""


def stored_threshold_check(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Whether each stored curve instance's thresholds are its residual percentiles.

    An instance holds at most one row per slot, so the exact percentile aggregate is bounded.
    """
    q1, q2 = cfg.risk_quantiles
    inst = [*PART, "TagId", "written_at"]
    g = (_stored(spark, base).distinct().groupBy(*inst)
         .agg(F.count(F.lit(1)).alias("n_rows"),
              F.min("Threhold1").alias("stored1"), F.max("Threhold1").alias("_max1"),
              F.min("Threhold2").alias("stored2"), F.max("Threhold2").alias("_max2"),
              F.percentile("ResidualValue", F.lit(q1)).alias("p75"),
              F.percentile("ResidualValue", F.lit(q2)).alias("p90")))

    def close(a, b):
        return F.abs(F.col(a) - F.col(b)) <= F.lit(1e-9) * F.abs(F.col(b))

    ok = ((F.col("stored1") == F.col("_max1")) & (F.col("stored2") == F.col("_max2"))
          & close("stored1", "p75") & close("stored2", "p90"))
    return g.select(*inst, "n_rows", "stored1", "stored2", "p75", "p90", ok.alias("consistent"))


STORED_THRESHOLD_CHECK_SQL = """
SELECT curve, BuildingId, TriggerTime, TagId, written_at, count(*) AS n_rows,
       min(Threhold1) AS stored1, min(Threhold2) AS stored2,
       quantile_cont(ResidualValue, 0.75) AS p75, quantile_cont(ResidualValue, 0.9) AS p90,
       min(Threhold1) = max(Threhold1) AND min(Threhold2) = max(Threhold2)
       AND abs(min(Threhold1) - quantile_cont(ResidualValue, 0.75)) <= 1e-9 * abs(quantile_cont(ResidualValue, 0.75))
       AND abs(min(Threhold2) - quantile_cont(ResidualValue, 0.9)) <= 1e-9 * abs(quantile_cont(ResidualValue, 0.9))
       AS consistent
FROM (SELECT DISTINCT * FROM stored_curves) GROUP BY 1, 2, 3, 4, 5
"""


def first_tag_regrade(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Current rows regraded with the thresholds of the device's lowest tag id."""
    cur = current_curves(_stored(spark, base))
    scope = [*PART, "DeviceId"]
    first = cur.groupBy(*scope).agg(F.min_by(F.struct("Threhold1", "Threhold2"), "TagId").alias("_t"))
    return (cur.join(first, scope)
            .select(*PART, "TagId", *SLOT, "DeviceId", "RiskIndex",
                    risk_index("ResidualValue", "_t.Threhold1", "_t.Threhold2").alias("first_tag_risk")))


FIRST_TAG_REGRADE_SQL = _CURRENT_SQL + """,
f AS (SELECT curve, BuildingId, TriggerTime, DeviceId, arg_min(Threhold1, TagId) AS t1, arg_min(Threhold2, TagId) AS t2
      FROM cur GROUP BY 1, 2, 3, 4)
SELECT cur.curve, cur.BuildingId, cur.TriggerTime, TagId, WeekDay, Time, cur.DeviceId, RiskIndex,
       CAST((ResidualValue >= t1) AS INTEGER) + CAST((ResidualValue >= t2) AS INTEGER) AS first_tag_risk
FROM cur JOIN f USING (curve, BuildingId, TriggerTime, DeviceId)
"""


def top_risk_slots(spark: SparkSession, base: str, cfg=DEFAULT, k: int = 5) -> DataFrame:
    """The k highest-residual slots of each tag in each current curve (a top-k report)."""
    cur = current_curves(_stored(spark, base))
    w = Window.partitionBy(*PART, "TagId").orderBy(
        F.col("ResidualValue").desc(), F.col("WeekDay").asc_nulls_first(), F.col("Time").asc())
    return (cur.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(*PART, "TagId", *SLOT, F.col("rank").cast("int").alias("rank"), "ResidualValue", "RiskIndex"))


TOP_RISK_SLOTS_SQL = _CURRENT_SQL + """
SELECT * FROM (
  SELECT curve, BuildingId, TriggerTime, TagId, WeekDay, Time,
         CAST(row_number() OVER (PARTITION BY curve, BuildingId, TriggerTime, TagId
              ORDER BY ResidualValue DESC, WeekDay ASC NULLS FIRST, Time ASC) AS INTEGER) AS rank,
         ResidualValue, RiskIndex FROM cur) WHERE rank <= 5
"""


def curve_preview(spark: SparkSession, base: str, cfg=DEFAULT, k: int = 5) -> DataFrame:
    """First k rows of each current curve partition in (TagId, WeekDay, Time) order.

    The first k rows of a partition are among the first k rows of its tags, so each tag is
    cut to k rows first and only those meet in the per-partition window.
    """
    cur = current_curves(_stored(spark, base))
    order = [F.col("TagId").asc(), F.col("WeekDay").asc_nulls_first(), F.col("Time").asc()]
    per_tag = cur.withColumn("_r", F.row_number().over(Window.partitionBy(*PART, "TagId").orderBy(*order[1:])))
    short = per_tag.filter(F.col("_r") <= k)
    return (short.withColumn("rank", F.row_number().over(Window.partitionBy(*PART).orderBy(*order)))
            .filter(F.col("rank") <= k)
            .select(*PART, F.col("rank").cast("int").alias("rank"), "TagId", *SLOT, "Value", "FittedValue",
                    "ResidualValue", "RiskIndex"))


CURVE_PREVIEW_SQL = _CURRENT_SQL + """
SELECT * FROM (
  SELECT curve, BuildingId, TriggerTime,
         CAST(row_number() OVER (PARTITION BY curve, BuildingId, TriggerTime
              ORDER BY TagId, WeekDay ASC NULLS FIRST, Time) AS INTEGER) AS rank,
         TagId, WeekDay, Time, Value, FittedValue, ResidualValue, RiskIndex FROM cur) WHERE rank <= 5
"""


def building_risk_summary(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Per current curve partition: devices, tags, rows per risk level and mean goodness."""
    cur = current_curves(_stored(spark, base))
    per_tag = cur.groupBy(*PART, "TagId").agg(
        F.max("FittedGoodness").alias("_g"), F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("RiskIndex") == 0, 1)).alias("_r0"),
        F.count(F.when(F.col("RiskIndex") == 1, 1)).alias("_r1"),
        F.count(F.when(F.col("RiskIndex") == 2, 1)).alias("_r2"),
        F.collect_set("DeviceId").alias("_d"))
    return (per_tag.groupBy(*PART).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("_d")))).cast("bigint").alias("n_devices"),
        F.count(F.lit(1)).alias("n_tags"), F.sum("_n").alias("n_rows"), F.sum("_r0").alias("n_risk0"),
        F.sum("_r1").alias("n_risk1"), F.sum("_r2").alias("n_risk2"), F.avg("_g").alias("mean_goodness"))
        .select(*PART, "n_devices", "n_tags", "n_rows", "n_risk0", "n_risk1", "n_risk2",
                (F.col("n_risk2") / F.col("n_rows")).alias("share_risk2"), "mean_goodness"))


BUILDING_RISK_SUMMARY_SQL = _CURRENT_SQL + """,
g AS (SELECT curve, BuildingId, TriggerTime, TagId, max(FittedGoodness) AS g FROM cur GROUP BY 1, 2, 3, 4)
SELECT c.curve, c.BuildingId, c.TriggerTime, count(DISTINCT DeviceId) AS n_devices, count(DISTINCT TagId) AS n_tags,
       count(*) AS n_rows, count(*) FILTER (WHERE RiskIndex = 0) AS n_risk0,
       count(*) FILTER (WHERE RiskIndex = 1) AS n_risk1, count(*) FILTER (WHERE RiskIndex = 2) AS n_risk2,
       count(*) FILTER (WHERE RiskIndex = 2) / count(*) AS share_risk2,
       (SELECT avg(g) FROM g WHERE g.curve = c.curve AND g.BuildingId = c.BuildingId AND g.TriggerTime = c.TriggerTime) AS mean_goodness
FROM cur c GROUP BY 1, 2, 3
"""


def risk_change_between_triggers(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """How each tag's slots moved between consecutive stored trigger dates of a building."""
    cur = current_curves(_stored(spark, base))
    series = ["curve", "BuildingId", "TagId"]
    triggers = cur.select(*series, "TriggerTime").distinct()
    pairs = (triggers.withColumn("prev_TriggerTime", F.lag("TriggerTime").over(
        Window.partitionBy(*series).orderBy("TriggerTime"))).filter(F.col("prev_TriggerTime").isNotNull()))
    now = cur.select(*series, "TriggerTime", *SLOT, "RiskIndex", "ResidualValue").join(
        pairs, [*series, "TriggerTime"])
    before = cur.select(*series, F.col("TriggerTime").alias("prev_TriggerTime"),
                        F.col("WeekDay").alias("_wd"), "Time",
                        F.col("RiskIndex").alias("_risk"), F.col("ResidualValue").alias("_res"))
    common = (now.join(before, [*series, "prev_TriggerTime", "Time"])
              .filter(F.col("WeekDay").eqNullSafe(F.col("_wd"))))
    agg = common.groupBy(*series, "TriggerTime", "prev_TriggerTime").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count(F.when(F.col("RiskIndex") > F.col("_risk"), 1)).alias("n_up"),
        F.count(F.when(F.col("RiskIndex") < F.col("_risk"), 1)).alias("n_down"),
        F.avg(F.col("ResidualValue") - F.col("_res")).alias("mean_residual_change"))
    return (pairs.join(agg, [*series, "TriggerTime", "prev_TriggerTime"], "left")
            .select(*series, "TriggerTime", "prev_TriggerTime",
                    F.coalesce("n_common", F.lit(0)).alias("n_common"),
                    F.coalesce("n_up", F.lit(0)).alias("n_up"),
                    F.coalesce("n_down", F.lit(0)).alias("n_down"), "mean_residual_change"))


RISK_CHANGE_BETWEEN_TRIGGERS_SQL = _CURRENT_SQL + """,
t AS (SELECT DISTINCT curve, BuildingId, TagId, TriggerTime FROM cur),
p AS (SELECT *, lag(TriggerTime) OVER (PARTITION BY curve, BuildingId, TagId ORDER BY TriggerTime) AS prev_TriggerTime FROM t),
c AS (SELECT p.curve, p.BuildingId, p.TagId, p.TriggerTime, p.prev_TriggerTime, a.RiskIndex AS r, b.RiskIndex AS rp,
             a.ResidualValue - b.ResidualValue AS d
      FROM p JOIN cur a ON a.curve = p.curve AND a.BuildingId = p.BuildingId AND a.TagId = p.TagId AND a.TriggerTime = p.TriggerTime
      JOIN cur b ON b.curve = p.curve AND b.BuildingId = p.BuildingId AND b.TagId = p.TagId AND b.TriggerTime = p.prev_TriggerTime
       AND a.WeekDay IS NOT DISTINCT FROM b.WeekDay AND a.Time = b.Time)
SELECT p.curve, p.BuildingId, p.TagId, p.TriggerTime, p.prev_TriggerTime,
       count(c.r) AS n_common, count(*) FILTER (WHERE c.r > c.rp) AS n_up, count(*) FILTER (WHERE c.r < c.rp) AS n_down,
       avg(c.d) AS mean_residual_change
FROM p LEFT JOIN c USING (curve, BuildingId, TagId, TriggerTime, prev_TriggerTime)
WHERE p.prev_TriggerTime IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""


def approx_residual_thresholds(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Sketch-based 75th and 90th residual percentiles per current curve and tag."""
    cur = current_curves(_stored(spark, base))
    q1, q2 = cfg.risk_quantiles
    return (cur.groupBy(*PART, "TagId")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("ResidualValue", [q1, q2], 10000).alias("_a"))
            .select(*PART, "TagId", "n", F.col("_a")[0].alias("a75"), F.col("_a")[1].alias("a90")))


def latest_daily_curves(current: DataFrame) -> DataFrame:
    """Per tag, its current daily rows from the partition with the greatest trigger date (then
    the smallest building id): tag_id, Time, FittedValue, Threhold1, Threhold2."""
    daily = current.filter(F.col("curve") == "daily")
    parts = daily.select("TagId", "TriggerTime", "BuildingId").distinct()
    order = Window.partitionBy("TagId").orderBy(F.col("TriggerTime").desc(), F.col("BuildingId").asc())
    pick = parts.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")
    chosen = daily.join(pick, ["TagId", "TriggerTime", "BuildingId"], "left_semi")
    return chosen.select(F.col("TagId").alias("tag_id"), "Time", "FittedValue", "Threhold1", "Threhold2")


def risk_episodes(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Stretches in which a tag's readings stay at the highest risk level of its latest daily curve."""
    points = series_points(read_table(spark, base, "readings")).withColumn("Time", time_of_day("epoch_s", cfg.utc_offset_s))
    residual = F.abs(F.col("value") - F.col("FittedValue"))
    graded = (points.join(bounded_broadcast(latest_daily_curves(current_curves(_stored(spark, base)))), ["tag_id", "Time"])
              .select("tag_id", "epoch_s", residual.alias("residual"),
                      (risk_index(residual, "Threhold1", "Threhold2") == 2).alias("high")))
    return episodes(graded, ["tag_id"], "epoch_s", "high", "residual", cfg.gap_after_s).select(
        "tag_id", "start_s", "end_s", "n_points", (F.col("total") / F.col("n_points")).alias("mean_residual"),
        F.col("peak").alias("max_residual"))


RISK_EPISODES_SQL = _CURRENT_SQL + """,
d AS (SELECT * FROM cur WHERE curve = 'daily'),
own AS (SELECT TagId, TriggerTime, min(BuildingId) AS BuildingId FROM d
        WHERE (TagId, TriggerTime) IN (SELECT (TagId, max(TriggerTime)) FROM d GROUP BY TagId) GROUP BY 1, 2),
ref AS (SELECT d.* FROM d JOIN own USING (TagId, TriggerTime, BuildingId)),
p AS (SELECT tag_id, epoch_s, avg(value) AS value FROM readings WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2),
g AS (SELECT tag_id, epoch_s, abs(p.value - ref.FittedValue) AS residual,
             abs(p.value - ref.FittedValue) >= ref.Threhold1 AND abs(p.value - ref.FittedValue) >= ref.Threhold2 AS high
      FROM p JOIN ref ON TagId = tag_id AND Time = strftime(make_timestamp((epoch_s + 28800) * 1000000), '%H:%M:%S')),
o AS (SELECT *, high AND NOT coalesce(lag(high) OVER w AND epoch_s - lag(epoch_s) OVER w <= 3600, false) AS begins
      FROM g WINDOW w AS (PARTITION BY tag_id ORDER BY epoch_s)),
n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY tag_id ORDER BY epoch_s) AS run FROM o)
SELECT tag_id, min(epoch_s) AS start_s, max(epoch_s) AS end_s, count(*) AS n_points, avg(residual) AS mean_residual,
       max(residual) AS max_residual
FROM n WHERE high GROUP BY tag_id, run
"""
