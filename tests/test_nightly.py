"""After each night the kept models equal a full rebuild, and a replay changes nothing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import detail_item, search_body, search_item
from vidmart.operators import models as m
from vidmart.plans import models as pm
from vidmart.plans.ingest import daily_video_load, video_store
from vidmart.plans.nightly import nightly_mart_update, run_nightly, update_models
from vidmart.schemas import DETAIL_PAGES, SEARCH_PAGES
from vidmart.session import new_run_dir
from vidmart.sinks.tables import MonthlyTables


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def assert_rebuilt(tables, store, categories):
    """Every kept model equals its definition over the stored videos."""
    clean = m.clean_videos(m.stage_videos(store.read()))
    with_category = m.attach_category(clean, m.category_dim(categories))
    for name, want in [("clean_videos", clean), ("channel_daily", m.channel_daily(clean)),
                       ("category_daily", m.category_daily(with_category)),
                       ("viral_videos", m.viral_videos(with_category))]:
        assert same(tables.read(name, want.schema), want), name


def night(spark, day, items, views="10"):
    """One made-up search run with the details of its videos."""
    run, at = f"search_{day}_x", dt.datetime.fromisoformat(day) + dt.timedelta(hours=3)
    search = spark.createDataFrame([(run, 1, at, search_body([search_item(v, p) for v, p in items], None))], SEARCH_PAGES)
    details = [detail_item(v, views=views, likes="2000") for v, _ in items]
    return search, spark.createDataFrame([(run, 1, at, "", json.dumps({"items": details}))], DETAIL_PAGES)


def test_nights_equal_a_rebuild_and_replays_change_nothing(spark, sf001):
    store, tables = video_store(spark, sf001), MonthlyTables(spark, new_run_dir(spark, "test_nightly"))
    categories = pm.categories(spark, sf001)
    update_models(store, tables, categories)
    # the second night holds a late video of an old month and one that is stored already
    for day, items in [("2026-05-31", [("new1", "2026-05-31T10:00:00Z"), ("new2", "2026-05-31T11:00:00Z")]),
                       ("2026-06-01", [("late", "2026-03-05T10:00:00Z"), ("new1", "2026-05-31T10:00:00Z")])]:
        search, details = night(spark, day, items)
        before = tables.parts("channel_daily")
        report = run_nightly(search, details, categories, store, tables)
        changed = {r["published_date"].isoformat(): r["new_videos"]
                   for r in spark.read.parquet(report.changed_days).collect()}
        assert changed == ({"2026-05-31": 2} if day == "2026-05-31" else {"2026-03-05": 1})
        month = 202605 if day == "2026-05-31" else 202603
        after = tables.parts("channel_daily")
        assert {k for k in after if after[k] != before.get(k)} == {month}  # other months keep their folders
        entries = list(tables.entries())
        assert run_nightly(search, details, categories, store, tables).changed_days is None
        assert MonthlyTables(spark, tables.root).entries() == entries
    assert_rebuilt(tables, store, categories)


def test_a_load_whose_update_was_lost_is_made_up_for(spark, sf001):
    store, tables = video_store(spark, sf001), MonthlyTables(spark, new_run_dir(spark, "test_nightly"))
    categories = pm.categories(spark, sf001).where("category_id = 10")
    update_models(store, tables, categories)
    new = store.read().limit(3).withColumn("video_id", F.concat(F.lit("x"), "video_id"))
    store.append(new, "load-without-update")
    update_models(store, tables, categories)
    assert_rebuilt(tables, store, categories)


def test_changed_days_have_the_totals_after_the_load(spark, sf01):
    changed = nightly_mart_update(spark, sf01)
    loaded = m.attach_category(m.clean_videos(m.stage_videos(daily_video_load(spark, sf01))),
                               m.category_dim(pm.categories(spark, sf01)))
    key = ["category_name", "category_group", "published_date"]
    before = pm.category_daily(spark, sf01).select(*key, F.col("video_count").alias("before"))
    want = (m.category_daily(loaded).join(before, key, "left")
            .withColumn("new_videos", F.col("video_count") - F.coalesce("before", F.lit(0))).where("new_videos > 0"))
    assert changed.count() > 0 and same(changed, want)
