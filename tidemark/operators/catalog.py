"""Catalog operators: job windows, the type-filtered tag catalog and channel names.

The catalog tables (hierarchy, tags, device tags, jobs) are small dimension tables next to the
readings; joins against them are planned by Spark (broadcast when their measured size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT
from ..functions.names import normalise_channel
from ..functions.timecols import date_to_epoch

JOB_KEYS = ["building_id", "create_time", "trigger_time"]


def job_windows(jobs: DataFrame, hierarchy: DataFrame, cfg=DEFAULT) -> DataFrame:
    """Distinct job windows with epoch bounds, request count, customer and validity."""
    h = hierarchy.select(F.col("id").alias("building_id"), "customer_id")
    return (jobs.groupBy(*JOB_KEYS).agg(F.count(F.lit(1)).alias("n_requests"))
            .join(h, "building_id", "left")
            .select(*JOB_KEYS,
                    date_to_epoch("create_time", cfg.utc_offset_s).alias("start_s"),
                    date_to_epoch("trigger_time", cfg.utc_offset_s).alias("end_s"),
                    F.datediff("trigger_time", "create_time").alias("days"),
                    "n_requests", "customer_id")
            .withColumn("valid", (F.col("start_s") < F.col("end_s")) & F.col("customer_id").isNotNull()))


def valid_jobs(jobs: DataFrame, hierarchy: DataFrame, cfg=DEFAULT) -> DataFrame:
    return job_windows(jobs, hierarchy, cfg).filter("valid").select(
        *JOB_KEYS, "start_s", "end_s", "customer_id")


def type_tag_ids(tags: DataFrame, cfg=DEFAULT) -> DataFrame:
    return tags.filter(F.col("type") == cfg.tag_type).select(F.col("id").alias("tag_id"))


def typed_catalog(device_tags: DataFrame, tags: DataFrame, cfg=DEFAULT,
                  named_only: bool = False) -> DataFrame:
    """Distinct device-tag rows whose tag has a master row of the modelled type."""
    dt = device_tags.select("customer_id", "device_id", "tag_id", "name")
    if named_only:
        dt = dt.filter(F.col("name").isNotNull())
    return dt.join(type_tag_ids(tags, cfg), "tag_id", "left_semi").distinct()


def with_channel(df: DataFrame, name: str = "name", out: str = "channel") -> DataFrame:
    return df.withColumn(out, normalise_channel(name))


def job_catalog(jobs: DataFrame, hierarchy: DataFrame, device_tags: DataFrame, tags: DataFrame,
                cfg=DEFAULT, named_only: bool = False) -> DataFrame:
    """Every type-2 tag of each valid job's customer: job keys, window, device, tag and name."""
    return valid_jobs(jobs, hierarchy, cfg).join(
        typed_catalog(device_tags, tags, cfg, named_only), "customer_id")
