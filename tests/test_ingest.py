"""Video ingest: page caps and stop rules, enrichment defaults, insert-if-new."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import detail_item, search_body, search_item
from vidmart.operators.loads import BROADCAST_ID_LIMIT, unseen_rows
from vidmart.plans import ingest as plans
from vidmart.plans.ingest import run_daily_video_load
from vidmart.schemas import DETAIL_PAGES, RAW_VIDEOS, SEARCH_PAGES
from vidmart.session import new_run_dir
from vidmart.sinks.tables import AppendOnlyStore
from vidmart.sources.pages import read_search_hits

START = dt.datetime(2026, 5, 31, 3, 0)


def page(run, no, items, token="t", minutes=0):
    return (run, no, START + dt.timedelta(minutes=minutes + no), search_body(items, token))


def test_hits_keep_position_and_drop_items_without_id(spark):
    pages = spark.createDataFrame([
        page("search_2026-05-31_a", 1, [search_item("v1"), search_item(None), search_item(""), search_item("v2")]),
        ("search_2026-05-31_a", 2, START, None),
    ], SEARCH_PAGES)
    hits = read_search_hits(pages).orderBy("item_pos").collect()
    assert [(h.video_id, h.item_pos) for h in hits] == [("v1", 0), ("v2", 3)]
    assert hits[0].published_at == dt.datetime(2026, 5, 31, 10)
    assert json.loads(hits[0].raw_payload)["id"]["videoId"] == "v1"


def _pages(spark):
    search = spark.createDataFrame([
        page("search_2026-05-31_a", 1, [search_item("v1"), search_item("v2"), search_item("v1")], token=None),
        page("search_2026-05-30_b", 1, [search_item("v2", title="other")], token=None, minutes=-100),
    ], SEARCH_PAGES)
    details = spark.createDataFrame([
        ("search_2026-05-31_a", 1, START, "v1,v2", json.dumps({"items": [
            detail_item("v1", topics=["https://x.example/a"], caption="TRUE"), detail_item("v2", likes=None)]})),
        ("search_2026-05-31_a", 1, START + dt.timedelta(hours=1), "v1,v2", json.dumps({"items": [
            detail_item("v1", views="99", topics=["https://x.example/a"], caption="TRUE")]})),
    ], DETAIL_PAGES)
    return search, details


def test_daily_load_first_write_wins_and_replay_adds_nothing(spark):
    search, details = _pages(spark)
    store = AppendOnlyStore(spark, new_run_dir(spark, "test_store"), RAW_VIDEOS)
    first = run_daily_video_load(search, details, store)
    assert first.added == 2
    stored = {r.video_id: r for r in store.read().collect()}
    assert stored["v2"].title == "other"            # run b's copy has the earlier load_ts
    assert stored["v1"].view_count == 99
    again = run_daily_video_load(search, details, store)
    assert again.added == 0 and store.read().count() == 2


def test_bad_counter_fails_the_load_or_is_returned(spark):
    # made-up responses: v1 has a bad counter in the older of two copies, v2 two in one run's only copy
    search, details = _pages(spark)
    bad = spark.createDataFrame([
        ("search_2026-05-31_a", 0, START - dt.timedelta(hours=1), "v1", json.dumps({"items": [
            detail_item("v1", views="1.2K")]})),
        ("search_2026-05-30_b", 1, START, "v2", json.dumps({"items": [detail_item("v2", likes="many", views="")]})),
    ], DETAIL_PAGES)
    details = details.unionByName(bad)
    store = AppendOnlyStore(spark, new_run_dir(spark, "test_store"), RAW_VIDEOS)
    with pytest.raises(Exception, match="non-integer"):
        run_daily_video_load(search, details, store)
    assert store.read().count() == 0
    rejects = new_run_dir(spark, "test_rejects")
    for added in (2, 0):  # the same load again adds neither videos nor rejects
        assert run_daily_video_load(search, details, store, load_id="day", rejects=rejects).added == added
    stored = {r.video_id: r for r in store.read().collect()}
    assert stored["v1"].view_count == 99 and stored["v2"].title != "other"  # run b's copy waits
    found = sorted((r.run_id, r.video_id, r.counter, r.value) for r in plans.read_load_rejects(spark, rejects).collect())
    assert found == [("search_2026-05-30_b", "v2", "like_count", "many"), ("search_2026-05-30_b", "v2", "view_count", "")]


def test_details_and_their_history(spark, tmp_path):
    _, details = _pages(spark)
    later = [("search_2026-06-01_c", 1, START + dt.timedelta(days=1), "v1", json.dumps({"items": [detail_item("v1", views="150")]}))]
    details.unionByName(spark.createDataFrame(later, DETAIL_PAGES)).write.parquet(f"{tmp_path}/detail_pages.parquet")
    found = {r.video_id: r for r in plans.video_details(spark, str(tmp_path)).collect()}
    assert (found["v1"].view_count, found["v1"].run_id, found["v2"].like_count) == (150, "search_2026-06-01_c", None)
    history = [(r.video_id, r.view_count, r.views_gained) for r in plans.video_stat_history(spark, str(tmp_path)).collect()]
    assert sorted(history, key=str) == [("v1", 150, 51), ("v1", 99, None), ("v2", 10, None)]


def test_detail_requests_follow_hit_order(spark, tmp_path):
    rows = [page("search_2026-05-31_a", n, [search_item(f"v{n}-{i:02d}") for i in range(30)]) for n in (1, 2)]
    spark.createDataFrame(rows, SEARCH_PAGES).write.parquet(f"{tmp_path}/search_pages.parquet")
    got = plans.detail_request_batches(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.batch_no) for r in got] == [(i + 1, 1 + i // 50) for i in range(60)]
    assert got[0].requested_ids.split(",") == [r.video_id for r in got[:50]]
    assert got[50].requested_ids.split(",") == [f"v2-{i:02d}" for i in range(20, 30)]


def test_replayed_load_is_not_computed(spark):
    store = AppendOnlyStore(spark, new_run_dir(spark, "test_store"), RAW_VIDEOS)
    search, details = _pages(spark)
    assert run_daily_video_load(search, details, store, load_id="day").added == 2
    broken = search.withColumn("body", F.raise_error(F.lit("read again")).cast("string"))
    assert run_daily_video_load(broken, details, store, load_id="day").added == 0


def test_stored_id_probe_same_with_and_without_broadcast(spark):
    stored = spark.createDataFrame([(f"s{i % 7}",) for i in range(40)] + [("c3",), ("c3",), ("c8",)],
                                   "video_id string")                                   # repeated stored ids
    candidates = spark.createDataFrame([(f"c{i}", i) for i in range(12)], "video_id string, n int")
    expected = sorted((f"c{i}", i) for i in range(12) if i not in (3, 8))
    for n_candidates in (12, BROADCAST_ID_LIMIT + 1):                                   # broadcast, then shuffled
        got = sorted(tuple(r) for r in unseen_rows(candidates, stored, n_candidates).collect())
        assert got == expected
