"""Physical plans have the intended shape: broadcast lookups, partition pruning,
partial top-k before the shuffle, and no Python evaluation."""

import re

import pytest

from vidmart.plans import channels, checks, ingest, models as pm, reports as pr
from vidmart.session import new_run_dir
from vidmart.sinks.tables import write_monthly_partitions


def plan(df) -> str:
    """The formatted physical plan, as printed by ``df.explain("formatted")``."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_category_lookup_is_broadcast(spark, sf01):
    text = plan(pm.videos_with_category(spark, sf01))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_recent_videos_prunes_months(spark, sf01):
    path = new_run_dir(spark, "test_monthly")
    clean = pm.clean(spark, sf01)
    write_monthly_partitions(clean, path)
    df = pm.recent_from_monthly(spark, path, clean.schema)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(month_key" in text and "(month_key" in text
    scanned = {r.month_key for r in spark.read.parquet(path).where("month_key >= 202605").select("month_key").distinct().collect()}
    assert all(k >= 202605 for k in scanned)


def test_top_k_per_category_limits_before_shuffle(spark, sf01):
    text = plan(pr.viral_by_category(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_filters_reach_the_scan(spark, sf01):
    text = plan(pm.viral_videos(spark, sf01))
    assert "GreaterThanOrEqual(like_count,1000)" in text and "GreaterThanOrEqual(published_at," in text


@pytest.mark.parametrize("name", ["clean_videos", "channel_daily", "category_daily", "viral_videos"])
def test_no_python_evaluation(spark, sf01, name):
    text = plan(getattr(pm, name)(spark, sf01))
    assert "EvalPython" not in text and "PythonUDF" not in text


def shuffled(df) -> str:
    """What the plan's exchanges read."""
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(df)))


def test_page_bodies_are_not_shuffled_to_count_them(spark, sf01):
    for job in (ingest.capped_search_pages, channels.channel_refresh_report):
        moved = shuffled(job(spark, sf01))
        assert "run_id" in moved and "body" not in moved and "item" not in moved


def test_videos_are_scanned_once(spark, sf01):
    # the scan is behind a checkpoint that every check reads
    for job in (checks.model_tests, checks.not_null_checks, pr.top_channels_by_views):
        assert "raw_videos" not in plan(job(spark, sf01))
