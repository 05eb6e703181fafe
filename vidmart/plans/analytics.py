"""The full model build: staging, clean videos, category dimension, the three marts
and the model tests, each written as its own table, in dependency order.

The clean model is written once (partitioned by month) and read back for the
dimension join and the three marts, so raw videos are parsed and filtered a
single time for the marts.

Each build writes to a folder of its own and is published when it is complete, so
readers keep the previous tables while a build runs and after one that failed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.operators import models as m
from vidmart.operators.quality import model_tests
from vidmart.plans.models import CATEGORY_DAILY_SQL, DEFAULT_AS_OF, categories
from vidmart.session import new_run_dir, use_utc
from vidmart.sinks.tables import (
    MONTH_KEY, materialize_table, read_manifest, read_monthly_partitions, write_monthly_partitions,
)
from vidmart.sources.tables import read_table

ANALYTICS_BUILD_SQL = CATEGORY_DAILY_SQL

_BUILDS = "path string, committed_at timestamp_ntz"
log = logging.getLogger(__name__)


@dataclass
class BuildOutput:
    root: str
    failed_tests: dict[str, int] = field(default_factory=dict)  # failing rows of each model test that failed

    def path(self, model: str) -> str:
        return f"{self.root}/{model}"


def in_parallel(*jobs) -> None:
    """Run independent write jobs concurrently; Spark schedules their tasks side by side."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


def build_models(spark: SparkSession, raw_videos: DataFrame, category_list: DataFrame, root: str,
                 as_of=DEFAULT_AS_OF) -> BuildOutput:
    """Rebuild every model in a new folder under ``root`` and publish it when complete.

    Models that do not depend on each other are written concurrently: staging,
    clean videos and the dimension first, then the three marts, then the tests.
    """
    out = BuildOutput(f"{root}/build-{uuid.uuid4().hex[:8]}")
    staged = m.stage_videos(raw_videos)
    clean = m.clean_videos(staged)
    dim = m.category_dim(category_list, as_of)
    in_parallel(
        lambda: staged.write.mode("overwrite").parquet(out.path("staged_videos")),
        lambda: write_monthly_partitions(clean, out.path("clean_videos")),
        lambda: materialize_table(dim, out.path("category_dim"), ["category_id"]),
    )
    clean_t = read_monthly_partitions(spark, out.path("clean_videos"), clean.schema).drop(MONTH_KEY)
    dim_t = spark.read.schema(dim.schema).parquet(out.path("category_dim"))

    chan = m.channel_daily(clean_t)
    with_cat = m.attach_category(clean_t, dim_t)
    cat = m.category_daily(with_cat)
    viral = m.viral_videos(with_cat, as_of)
    in_parallel(
        lambda: materialize_table(chan, out.path("channel_daily"), ["channel_id", "published_date"]),
        lambda: materialize_table(cat, out.path("category_daily"), ["category_name", "published_date"]),
        lambda: materialize_table(viral, out.path("viral_videos"), ["published_date", "video_id"]),
    )
    chan_t = spark.read.schema(chan.schema).parquet(out.path("channel_daily"))
    cat_t = spark.read.schema(cat.schema).parquet(out.path("category_daily"))
    model_tests(clean_t, chan_t, cat_t).coalesce(1).write.mode("overwrite").parquet(out.path("model_tests"))
    out.failed_tests = _failed_tests(spark, out)
    if out.failed_tests:
        log.warning("model tests failed in %s: %s", out.root, out.failed_tests)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(out.root, now)], _BUILDS).coalesce(1).write.mode("append").json(f"{root}/_builds")
    return out


def _failed_tests(spark: SparkSession, build: BuildOutput) -> dict[str, int]:
    failed = spark.read.parquet(build.path("model_tests")).where("not passed")
    return {r["test_name"]: r["failures"] for r in failed.collect()}  # one row for each test at most


def latest_build(spark: SparkSession, root: str) -> BuildOutput | None:
    """The newest complete build under ``root``; None if there is none yet."""
    builds = read_manifest(spark, f"{root}/_builds", _BUILDS)
    if not builds:
        return None
    newest = BuildOutput(max(builds, key=lambda b: b["committed_at"])["path"])
    newest.failed_tests = _failed_tests(spark, newest)
    return newest


def analytics_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rebuild all models from the stored videos and category list; returns the
    daily category mart as written, most viewed first."""
    use_utc(spark)
    out = build_models(spark, read_table(spark, data_dir, "raw_videos"), categories(spark, data_dir),
                       new_run_dir(spark, "analytics"), as_of)
    cat = spark.read.parquet(out.path("category_daily"))
    return cat.orderBy(F.desc("total_views"), "category_name", "published_date", "category_group")
