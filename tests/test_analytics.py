"""The full build writes every model equal to its own job, and a rebuild writes the same tables."""

import pytest
from pyspark.sql import functions as F

from vidmart.plans import checks, models as pm
from vidmart.plans.analytics import build_models, latest_build
from vidmart.session import new_run_dir
from vidmart.sources.tables import read_table


def same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_build_writes_every_model(spark, sf01):
    root = new_run_dir(spark, "test_build")
    out = build_models(spark, read_table(spark, sf01, "raw_videos"), pm.categories(spark, sf01), root)

    def read(name):
        return spark.read.parquet(out.path(name))
    assert same(read("staged_videos"), pm.staged_videos(spark, sf01))
    assert same(read("clean_videos").drop("month_key"), pm.clean(spark, sf01))
    assert same(read("category_dim"), pm.category_dim(spark, sf01))
    assert same(read("channel_daily"), pm.channel_daily(spark, sf01))
    assert same(read("category_daily"), pm.category_daily(spark, sf01))
    assert same(read("viral_videos"), pm.viral_videos(spark, sf01))
    assert same(read("model_tests"), checks.model_tests(spark, sf01))
    again = build_models(spark, read_table(spark, sf01, "raw_videos"), pm.categories(spark, sf01), root)
    assert same(spark.read.parquet(again.path("category_daily")), pm.category_daily(spark, sf01))


def test_failed_build_leaves_the_previous_tables(spark, sf001):
    root = new_run_dir(spark, "test_failed_build")
    videos, categories = read_table(spark, sf001, "raw_videos"), pm.categories(spark, sf001)
    assert latest_build(spark, root) is None
    first = build_models(spark, videos, categories, root)
    assert first.failed_tests == {r.test_name: r.failures for r in checks.model_tests(spark, sf001).collect()
                                  if not r.passed}
    broken = videos.withColumn("title", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        build_models(spark, broken, categories, root)
    assert latest_build(spark, root) == first
    assert same(spark.read.parquet(latest_build(spark, root).path("category_daily")), pm.category_daily(spark, sf001))


def test_build_reports_failed_model_tests(spark, sf001):
    videos = read_table(spark, sf001, "raw_videos")
    found = build_models(spark, videos.union(videos), pm.categories(spark, sf001), new_run_dir(spark, "test_twice"))
    assert found.failed_tests["unique_clean_video_id"] == pm.clean(spark, sf001).count()
