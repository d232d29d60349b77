"""Catalog and job-planning queries: which jobs run, over which tags, and what is inconsistent.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input tables registered
as views under their own names; the tests compare the Spark plan with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.scoring import is_usable
from ..operators import catalog as cat
from ..operators.joins import bounded_broadcast
from ..session import cut_lineage, task_count
from ..sources.tables import read_table

JOB_KEYS = cat.JOB_KEYS

# Channel normalisation in DuckDB (RE2): the same three steps as the Spark expression.
CHANNEL_SQL = ("regexp_replace(translate(regexp_replace(name, '[\\x21\\x23-\\x7E！]', '', 'g'),"
               " '（），', '   '), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')")


def _t(spark, base, name):
    return read_table(spark, base, name)


def job_windows(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Distinct job windows with epoch bounds, flagged when inverted or the building is unknown."""
    return cat.job_windows(_t(spark, base, "jobs"), _t(spark, base, "hierarchy"), cfg)


JOB_WINDOWS_SQL = """
SELECT j.building_id, j.create_time, j.trigger_time,
       CAST(epoch(j.create_time) AS BIGINT) - 28800 AS start_s,
       CAST(epoch(j.trigger_time) AS BIGINT) - 28800 AS end_s,
       CAST(j.trigger_time - j.create_time AS INTEGER) AS days,
       j.n_requests, h.customer_id,
       (epoch(j.create_time) < epoch(j.trigger_time)) AND h.customer_id IS NOT NULL AS valid
FROM (SELECT building_id, create_time, trigger_time, count(*) AS n_requests
      FROM jobs GROUP BY ALL) j
LEFT JOIN hierarchy h ON h.id = j.building_id
"""


def building_tag_catalog(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Per valid job, every type-2 tag of the building's customer with its device and name."""
    return cat.job_catalog(_t(spark, base, "jobs"), _t(spark, base, "hierarchy"),
                           _t(spark, base, "device_tags"), _t(spark, base, "tags"), cfg).select(
        *JOB_KEYS, "customer_id", "device_id", "tag_id", "name")


_VALID_JOBS_SQL = """
valid_jobs AS (
  SELECT DISTINCT j.building_id, j.create_time, j.trigger_time, h.customer_id,
         CAST(epoch(j.create_time) AS BIGINT) - 28800 AS start_s,
         CAST(epoch(j.trigger_time) AS BIGINT) - 28800 AS end_s
  FROM jobs j JOIN hierarchy h ON h.id = j.building_id
  WHERE j.create_time < j.trigger_time),
typed AS (
  SELECT DISTINCT d.customer_id, d.device_id, d.tag_id, d.name FROM device_tags d
  WHERE d.tag_id IN (SELECT id FROM tags WHERE type = 2)),
job_tags AS (
  SELECT v.*, t.device_id, t.tag_id, t.name FROM valid_jobs v JOIN typed t USING (customer_id))
"""

BUILDING_TAG_CATALOG_SQL = "WITH" + _VALID_JOBS_SQL + """
SELECT building_id, create_time, trigger_time, customer_id, device_id, tag_id, name FROM job_tags
"""


def skipped_jobs(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Jobs that produce nothing, with the first reason that applies."""
    windows = job_windows(spark, base, cfg)
    typed = cat.typed_catalog(_t(spark, base, "device_tags"), _t(spark, base, "tags"), cfg)
    jt = windows.filter("valid").join(typed.select("customer_id", "tag_id"), "customer_id")
    with_tags = jt.select(*JOB_KEYS).distinct().withColumn("_has_tags", F.lit(True))
    readings = _t(spark, base, "readings").filter(is_usable("value")).select("tag_id", "epoch_s")
    with_readings = (readings.join(bounded_broadcast(jt.select(*JOB_KEYS, "tag_id", "start_s", "end_s")), "tag_id")
                     .filter((F.col("epoch_s") >= F.col("start_s")) & (F.col("epoch_s") < F.col("end_s")))
                     .select(*JOB_KEYS).distinct().withColumn("_has_readings", F.lit(True)))
    reason = (F.when(F.col("customer_id").isNull(), "unknown_building")
              .when(F.col("create_time") >= F.col("trigger_time"), "empty_window")
              .when(F.col("_has_tags").isNull(), "no_tags")
              .when(F.col("_has_readings").isNull(), "no_readings"))
    return (windows.join(with_tags, JOB_KEYS, "left").join(with_readings, JOB_KEYS, "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*JOB_KEYS, "reason"))


SKIPPED_JOBS_SQL = """
WITH j AS (SELECT DISTINCT building_id, create_time, trigger_time FROM jobs),
jc AS (SELECT j.*, h.customer_id, CAST(epoch(j.create_time) AS BIGINT) - 28800 AS start_s,
              CAST(epoch(j.trigger_time) AS BIGINT) - 28800 AS end_s
       FROM j LEFT JOIN hierarchy h ON h.id = j.building_id),
jt AS (SELECT jc.*, d.tag_id FROM jc JOIN device_tags d ON d.customer_id = jc.customer_id
       WHERE d.tag_id IN (SELECT id FROM tags WHERE type = 2)),
hasr AS (SELECT DISTINCT jt.building_id, jt.create_time, jt.trigger_time FROM jt JOIN readings r
         ON r.tag_id = jt.tag_id AND r.epoch_s >= jt.start_s AND r.epoch_s < jt.end_s
         WHERE r.value IS NOT NULL AND NOT isnan(r.value)),
x AS (SELECT jc.building_id, jc.create_time, jc.trigger_time,
        CASE WHEN jc.customer_id IS NULL THEN 'unknown_building'
             WHEN jc.create_time >= jc.trigger_time THEN 'empty_window'
             WHEN NOT EXISTS (SELECT 1 FROM jt WHERE jt.building_id = jc.building_id
                  AND jt.create_time = jc.create_time AND jt.trigger_time = jc.trigger_time) THEN 'no_tags'
             WHEN NOT EXISTS (SELECT 1 FROM hasr WHERE hasr.building_id = jc.building_id
                  AND hasr.create_time = jc.create_time AND hasr.trigger_time = jc.trigger_time) THEN 'no_readings'
        END AS reason FROM jc)
SELECT * FROM x WHERE reason IS NOT NULL
"""


def shared_customer_buildings(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Pairs of buildings of one customer, which receive the same tag set, with its size."""
    b = _t(spark, base, "hierarchy").filter(F.col("node_type") == 2).select("id", "customer_id")
    typed = cat.typed_catalog(_t(spark, base, "device_tags"), _t(spark, base, "tags"), cfg)
    n_tags = typed.groupBy("customer_id").agg(F.countDistinct("tag_id").alias("n_tags"))
    pairs = (b.alias("a").join(b.alias("b"), "customer_id")
             .filter(F.col("a.id") < F.col("b.id"))
             .select("customer_id", F.col("a.id").alias("building_a"), F.col("b.id").alias("building_b")))
    return (pairs.join(n_tags, "customer_id", "left")
            .select("customer_id", "building_a", "building_b",
                    F.coalesce("n_tags", F.lit(0)).cast("bigint").alias("n_tags")))


SHARED_CUSTOMER_BUILDINGS_SQL = """
WITH b AS (SELECT id, customer_id FROM hierarchy WHERE node_type = 2),
n AS (SELECT customer_id, count(DISTINCT tag_id) AS n_tags FROM device_tags
      WHERE tag_id IN (SELECT id FROM tags WHERE type = 2) GROUP BY 1)
SELECT a.customer_id, a.id AS building_a, b.id AS building_b, coalesce(n.n_tags, 0) AS n_tags
FROM b a JOIN b b ON a.customer_id = b.customer_id AND a.id < b.id
LEFT JOIN n ON n.customer_id = a.customer_id
"""


def node_building_rollup(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Each node's nearest building, top node and depth, by pointer jumping over parent links.

    Every round joins each unfinished path segment with the segment that starts where it
    ends, doubling its length, so ``log2(nodes)`` rounds reach any depth. A node still
    unfinished after enough rounds to cover every node sits on or above a cycle.
    """
    h = _t(spark, base, "hierarchy").select("id", "parent_id", "node_type")
    ids = h.select(F.col("id").alias("parent_id"), F.lit(True).alias("_known"))
    seg = (h.join(ids, "parent_id", "left")
           .select(F.col("id").alias("node_id"), "node_type",
                   F.when(F.col("_known"), F.col("parent_id")).otherwise(F.col("id")).alias("end"),
                   F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).alias("len"),
                   F.col("_known").isNull().alias("term"),
                   F.when(F.col("node_type") == 2, F.col("id")).alias("bnear")))
    n = max(h.count(), 1)
    rounds = max(n - 1, 1).bit_length() + 1
    for _ in range(rounds):
        nxt = seg.select(F.col("node_id").alias("end"), F.col("end").alias("_end"),
                         F.col("len").alias("_len"), F.col("term").alias("_term"),
                         F.col("bnear").alias("_bnear"))
        seg = (seg.join(nxt, "end", "left")
               .select("node_id", "node_type",
                       F.when(F.col("term"), F.col("end")).otherwise(F.col("_end")).alias("end"),
                       F.when(F.col("term"), F.col("len")).otherwise(F.col("len") + F.col("_len")).alias("len"),
                       (F.col("term") | F.col("_term")).alias("term"),
                       F.when(F.col("term"), F.col("bnear"))
                       .otherwise(F.coalesce("bnear", "_bnear")).alias("bnear")))
        seg = cut_lineage(seg)
    return seg.select(
        "node_id", "node_type",
        F.when(F.col("term"), F.col("bnear")).alias("building_id"),
        F.when(F.col("term"), F.col("end")).alias("root_id"),
        F.when(F.col("term"), F.col("len")).cast("int").alias("depth"))


NODE_BUILDING_ROLLUP_SQL = """
WITH RECURSIVE walk(node_id, cur, depth, bld, path) AS (
  SELECT id, id, 0, CASE WHEN node_type = 2 THEN id END, [id] FROM hierarchy
  UNION ALL
  SELECT w.node_id, h.id, w.depth + 1, coalesce(w.bld, CASE WHEN h.node_type = 2 THEN h.id END),
         list_append(w.path, h.id)
  FROM walk w JOIN hierarchy c ON c.id = w.cur JOIN hierarchy h ON h.id = c.parent_id
  WHERE NOT list_contains(w.path, h.id)),
last AS (SELECT node_id, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(bld, depth) AS bld
         FROM walk GROUP BY 1),
cyc AS (SELECT DISTINCT w.node_id FROM walk w JOIN hierarchy c ON c.id = w.cur
        JOIN hierarchy h ON h.id = c.parent_id WHERE list_contains(w.path, h.id))
SELECT h.id AS node_id, h.node_type,
       CASE WHEN cyc.node_id IS NULL THEN l.bld END AS building_id,
       CASE WHEN cyc.node_id IS NULL THEN l.cur END AS root_id,
       CASE WHEN cyc.node_id IS NULL THEN l.depth END AS depth
FROM hierarchy h JOIN last l ON l.node_id = h.id LEFT JOIN cyc ON cyc.node_id = h.id
"""


def orphan_catalog_tags(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Tags present in one catalog source but missing from another, with their reading count."""
    dt = _t(spark, base, "device_tags").select("tag_id", "device_id", "name")
    master = _t(spark, base, "tags").select(F.col("id").alias("tag_id")).distinct()
    counts = _t(spark, base, "readings").groupBy("tag_id").agg(F.count(F.lit(1)).alias("n_readings"))
    listed = dt.groupBy("tag_id").agg(F.countDistinct("device_id").alias("_devices"),
                                      F.count("name").alias("_names"))
    problems = [
        listed.join(master, "tag_id", "left_anti").select("tag_id", F.lit("missing_master").alias("problem")),
        master.join(listed, "tag_id", "left_anti").select("tag_id", F.lit("unlisted").alias("problem")),
        counts.join(listed, "tag_id", "left_anti").select("tag_id", F.lit("uncatalogued_readings").alias("problem")),
        listed.join(counts, "tag_id", "left_anti").select("tag_id", F.lit("no_readings").alias("problem")),
        listed.filter(F.col("_names") == 0).select("tag_id", F.lit("null_name").alias("problem")),
        listed.filter(F.col("_devices") >= 2).select("tag_id", F.lit("multi_device").alias("problem")),
    ]
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return (out.join(counts, "tag_id", "left")
            .select("tag_id", "problem", F.coalesce("n_readings", F.lit(0)).alias("n_readings")))


ORPHAN_CATALOG_TAGS_SQL = """
WITH l AS (SELECT tag_id, count(DISTINCT device_id) AS nd, count(name) AS nn FROM device_tags GROUP BY 1),
m AS (SELECT DISTINCT id AS tag_id FROM tags),
c AS (SELECT tag_id, count(*) AS n FROM readings GROUP BY 1),
p AS (
  SELECT tag_id, 'missing_master' AS problem FROM l WHERE tag_id NOT IN (SELECT tag_id FROM m)
  UNION ALL SELECT tag_id, 'unlisted' FROM m WHERE tag_id NOT IN (SELECT tag_id FROM l)
  UNION ALL SELECT tag_id, 'uncatalogued_readings' FROM c WHERE tag_id NOT IN (SELECT tag_id FROM l)
  UNION ALL SELECT tag_id, 'no_readings' FROM l WHERE tag_id NOT IN (SELECT tag_id FROM c)
  UNION ALL SELECT tag_id, 'null_name' FROM l WHERE nn = 0
  UNION ALL SELECT tag_id, 'multi_device' FROM l WHERE nd >= 2)
SELECT p.tag_id, p.problem, coalesce(c.n, 0) AS n_readings FROM p LEFT JOIN c USING (tag_id)
"""


def normalised_tag_names(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Each catalog tag's display name reduced to the channel name the jobs match on."""
    dt = _t(spark, base, "device_tags").filter(F.col("name").isNotNull())
    return cat.with_channel(dt.select("device_id", "tag_id", "name").distinct())


NORMALISED_TAG_NAMES_SQL = f"""
SELECT DISTINCT device_id, tag_id, name, {CHANNEL_SQL} AS channel
FROM device_tags WHERE name IS NOT NULL
"""


def name_collisions(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Channels of one device that two or more tags normalise to."""
    named = normalised_tag_names(spark, base, cfg)
    return (named.groupBy("device_id", "channel")
            .agg(F.countDistinct("tag_id").alias("n_tags"),
                 F.array_sort(F.collect_set("tag_id")).alias("tag_ids"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .filter(F.col("n_tags") >= 2)
            .select("device_id", "channel", "n_tags", "tag_ids", "names"))


NAME_COLLISIONS_SQL = f"""
WITH n AS (SELECT DISTINCT device_id, tag_id, name, {CHANNEL_SQL} AS channel
           FROM device_tags WHERE name IS NOT NULL)
SELECT device_id, channel, count(DISTINCT tag_id) AS n_tags,
       list_sort(list(DISTINCT tag_id)) AS tag_ids, list_sort(list(DISTINCT name)) AS names
FROM n GROUP BY 1, 2 HAVING count(DISTINCT tag_id) >= 2
"""


def distinct_channel_names(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Channel vocabulary with device, tag and reporting-tag counts."""
    named = normalised_tag_names(spark, base, cfg)
    reporting = (_t(spark, base, "readings").filter(is_usable("value")).select("tag_id").distinct()
                 .withColumn("_rep", F.lit(1)))
    return (named.join(reporting, "tag_id", "left")
            .groupBy("channel")
            .agg(F.countDistinct("device_id").alias("n_devices"),
                 F.countDistinct("tag_id").alias("n_tags"),
                 F.countDistinct(F.when(F.col("_rep") == 1, F.col("tag_id"))).alias("n_reporting_tags")))


DISTINCT_CHANNEL_NAMES_SQL = f"""
WITH n AS (SELECT DISTINCT device_id, tag_id, {CHANNEL_SQL} AS channel
           FROM device_tags WHERE name IS NOT NULL),
r AS (SELECT DISTINCT tag_id FROM readings WHERE value IS NOT NULL AND NOT isnan(value))
SELECT channel, count(DISTINCT device_id) AS n_devices, count(DISTINCT tag_id) AS n_tags,
       count(DISTINCT CASE WHEN tag_id IN (SELECT tag_id FROM r) THEN tag_id END) AS n_reporting_tags
FROM n GROUP BY 1
"""


def job_history_requests(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Distinct (tag, epoch range) fetches the valid jobs need, with how many jobs share each."""
    jc = cat.job_catalog(_t(spark, base, "jobs"), _t(spark, base, "hierarchy"),
                         _t(spark, base, "device_tags"), _t(spark, base, "tags"), cfg)
    return (jc.groupBy("tag_id", "start_s", "end_s")
            .agg(F.countDistinct(*JOB_KEYS).alias("n_jobs")))


JOB_HISTORY_REQUESTS_SQL = "WITH" + _VALID_JOBS_SQL + """
SELECT tag_id, start_s, end_s, count(DISTINCT (building_id, create_time, trigger_time)) AS n_jobs
FROM job_tags GROUP BY 1, 2, 3
"""


# Readings of a tag are counted in time ranges of this length.
COUNTED_S = 7 * 86400


def window_readings(spark: SparkSession, base: str, cfg=DEFAULT) -> DataFrame:
    """Usable history per job and tag inside the job's window, zero counts included."""
    jc = cat.job_catalog(_t(spark, base, "jobs"), _t(spark, base, "hierarchy"),
                         _t(spark, base, "device_tags"), _t(spark, base, "tags"), cfg)
    jt = jc.select(*JOB_KEYS, "tag_id", "start_s", "end_s").distinct()
    r = _t(spark, base, "readings").filter(is_usable("value")).select("tag_id", "epoch_s")
    # Repeats are counted once for all jobs, in parts whose size does not grow with the table.
    dealt = r.repartition(task_count(spark, r.count()), "tag_id", F.floor(F.col("epoch_s") / COUNTED_S))
    times = dealt.groupBy("tag_id", F.floor(F.col("epoch_s") / COUNTED_S), "epoch_s").agg(F.count(F.lit(1)).alias("n"))
    inside = (times.join(bounded_broadcast(jt), "tag_id")
              .filter((F.col("epoch_s") >= F.col("start_s")) & (F.col("epoch_s") < F.col("end_s"))))
    agg = inside.groupBy(*JOB_KEYS, "tag_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_epochs"),
        F.min("epoch_s").alias("first_epoch_s"), F.max("epoch_s").alias("last_epoch_s"))
    return (jt.join(agg, [*JOB_KEYS, "tag_id"], "left")
            .select(*JOB_KEYS, "tag_id",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_epochs", F.lit(0)).alias("n_epochs"),
                    "first_epoch_s", "last_epoch_s"))


WINDOW_READINGS_SQL = "WITH" + _VALID_JOBS_SQL + """,
jt AS (SELECT DISTINCT building_id, create_time, trigger_time, tag_id, start_s, end_s FROM job_tags)
SELECT jt.building_id, jt.create_time, jt.trigger_time, jt.tag_id,
       count(r.epoch_s) AS n_rows, count(DISTINCT r.epoch_s) AS n_epochs,
       min(r.epoch_s) AS first_epoch_s, max(r.epoch_s) AS last_epoch_s
FROM jt LEFT JOIN readings r ON r.tag_id = jt.tag_id AND r.epoch_s >= jt.start_s
     AND r.epoch_s < jt.end_s AND r.value IS NOT NULL AND NOT isnan(r.value)
GROUP BY 1, 2, 3, 4
"""
