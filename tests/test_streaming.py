"""Streams over hand-built landed files equal the batch result across stops and restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vidmart.operators import models as m
from vidmart.schemas import RAW_VIDEOS
from vidmart.session import new_run_dir
from vidmart.streaming import marts

T = dt.datetime(2026, 5, 1, 12)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# made-up stored video rows
def video(i, channel="UCa", title="Hello", views=10, likes=1, day=0, duration="PT1M"):
    return (T + dt.timedelta(hours=i), f"v{i:04d}", channel, T + dt.timedelta(days=day), title, views, likes, "{}",
            1, 0, 0, duration, i % 2 == 0, "[]", "10")


def test_channel_mart_stream_matches_batch_across_restarts(spark):
    root = new_run_dir(spark, "test_mart_stream")
    # a late video for an old day, a null like count and a title that the clean model drops
    rounds = [[video(i) for i in range(5)],
              [video(5, likes=None), video(6, title="café"), video(7, day=0, views=0)],
              [video(8, channel="UCb", day=2), video(9, day=0, duration="PT1H")]]
    for rows in rounds:
        spark.createDataFrame(rows, RAW_VIDEOS).write.mode("append").parquet(f"{root}/landing")
        marts.run_channel_daily_stream(spark, f"{root}/landing", f"{root}/changes", f"{root}/checkpoint",
                                       max_files_per_trigger=1)
    got = marts.read_channel_daily(spark, f"{root}/changes")
    allv = spark.createDataFrame([r for rs in rounds for r in rs], RAW_VIDEOS)
    want = m.channel_daily(m.clean_videos(m.stage_videos(allv)))
    assert got.count() == want.count() == 2
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    # restarting with nothing new changes nothing
    marts.run_channel_daily_stream(spark, f"{root}/landing", f"{root}/changes", f"{root}/checkpoint")
    assert marts.read_channel_daily(spark, f"{root}/changes").exceptAll(got).count() == 0
    # compaction keeps the mart; later epochs still apply on top of the compacted base
    assert marts.compact_changes(spark, f"{root}/changes", marts.CHANNEL_KEYS) >= 2
    assert same_rows(marts.read_channel_daily(spark, f"{root}/changes"), got)
    late = [video(10, day=0, views=5), video(11, channel="UCc", day=1)]
    spark.createDataFrame(late, RAW_VIDEOS).write.mode("append").parquet(f"{root}/landing")
    marts.run_channel_daily_stream(spark, f"{root}/landing", f"{root}/changes", f"{root}/checkpoint")
    allv = allv.unionByName(spark.createDataFrame(late, RAW_VIDEOS))
    want = m.channel_daily(m.clean_videos(m.stage_videos(allv)))
    assert same_rows(marts.read_channel_daily(spark, f"{root}/changes"), want.select(*got.columns))
    assert got.where(F.col("channel_id") == "UCa").first().videos_count == 8
    with pytest.raises(ValueError):  # the change folders belong to the first checkpoint
        marts.run_channel_daily_stream(spark, f"{root}/landing", f"{root}/changes", f"{root}/other_checkpoint")


def test_video_load_stream_matches_batch(spark):
    import json

    from tests.helpers import detail_item, search_body, search_item
    from vidmart.plans.ingest import run_daily_video_load
    from vidmart.schemas import DETAIL_PAGES, SEARCH_PAGES
    from vidmart.sinks.tables import AppendOnlyStore
    from vidmart.streaming.loads import land_pages, run_video_load_stream

    root = new_run_dir(spark, "test_video_stream")
    t0 = dt.datetime(2026, 5, 30, 3)
    # made-up landed pages: run b repeats a video of run a; run a has a failed fetch that is retried later
    detail = spark.createDataFrame([
        ("search_2026-05-30_a", 1, t0, "v1,v2", json.dumps({"items": [detail_item("v1"), detail_item("v2", views="7")]})),
        ("search_2026-05-31_b", 1, t0 + dt.timedelta(days=1), "v2,v3",
         json.dumps({"items": [detail_item("v2", views="70"), detail_item("v3")]})),
    ], DETAIL_PAGES)
    land_pages(detail, f"{root}/details")
    rounds = [
        [("search_2026-05-30_a", 1, t0, search_body([search_item("v1")])),
         ("search_2026-05-30_a", 2, t0 + dt.timedelta(minutes=1), None)],
        [("search_2026-05-30_a", 2, t0 + dt.timedelta(minutes=5), search_body([search_item("v2")], None)),
         ("search_2026-05-31_b", 1, t0 + dt.timedelta(days=1), search_body([search_item("v2"), search_item("v3")], None))],
        # one new video in two runs with one fetch time, the greater run id first
        [("search_2026-06-02_d", 1, t0 + dt.timedelta(days=2), search_body([search_item("v4", title="later run")], None)),
         ("search_2026-06-01_c", 1, t0 + dt.timedelta(days=2), search_body([search_item("v4", title="first run")], None))],
    ]
    store = AppendOnlyStore(spark, f"{root}/stream_store", RAW_VIDEOS)
    for rows in rounds:
        for row in sorted(rows, key=lambda r: r[2]):  # each page lands as its own file, in fetch order
            land_pages(spark.createDataFrame([row], SEARCH_PAGES).coalesce(1), f"{root}/search")
        run_video_load_stream(spark, f"{root}/search", f"{root}/details", store, f"{root}/checkpoint",
                              max_files_per_trigger=1)
    batch = AppendOnlyStore(spark, f"{root}/batch_store", RAW_VIDEOS)
    all_pages = spark.createDataFrame([r for rs in rounds for r in rs], SEARCH_PAGES)
    run_daily_video_load(all_pages, detail, batch)
    got, want = store.read(), batch.read()
    assert got.count() == 4 and same_rows(got, want)
    stored = {r.video_id: r for r in got.collect()}
    assert stored["v2"].view_count == 7 and stored["v4"].title == "first run"
    at_once = AppendOnlyStore(spark, f"{root}/at_once", RAW_VIDEOS)
    run_video_load_stream(spark, f"{root}/search", f"{root}/details", at_once, f"{root}/other_checkpoint")
    assert same_rows(at_once.read(), want)


def test_channel_refresh_stream_matches_batch(spark):
    import json

    from vidmart.plans.channels import run_weekly_refresh
    from vidmart.schemas import CHANNEL_PAGES, RAW_CHANNELS
    from vidmart.sinks.tables import SnapshotTable
    from vidmart.streaming.loads import run_channel_refresh_stream

    root = new_run_dir(spark, "test_channel_stream")
    t0 = dt.datetime(2026, 3, 7, 3)

    def page(run, batch, minutes, items, published=None):
        body = json.dumps({"items": [{"id": cid, "snippet": {"title": name, "publishedAt": published},
                                      "statistics": {"viewCount": views, "subscriberCount": "1", "videoCount": "2"}}
                                     for cid, name, views in items]})
        return (run, batch, t0 + dt.timedelta(minutes=minutes), ",".join(i[0] for i in items), body)

    # made-up channel responses: an update, a late page older than the stored row, a duplicated page, a reject
    stored = [("UCa", "A", "", dt.datetime(2020, 1, 1), None, 1, 1, 1, t0),
              ("UCb", "B", "", dt.datetime(2020, 1, 1), None, 1, 1, 1, t0 + dt.timedelta(days=1))]
    pages = [page("channels_1", 1, 10, [("UCa", "A2", "5"), ("UCnew", "N", "7"), ("bad", "X", "1")]),
             page("channels_1", 2, 20, [("UCb", "B-old", "9")]),
             page("channels_1", 2, 20, [("UCb", "B-old", "9")]),
             page("channels_2", 1, 30, [("UCa", "A3", "6"), ("UCnew", "N2", "1.2K")]),
             page("channels_3", 1, 40, [("UCnew", "N3", "8"), ("UCa", "A4", "7")], "2021-01-01T00:00:00Z")]
    # two copies of a new channel with one fetch time: the later batch counts, in whichever order they land
    ties = [page("channels_4", 1, 50, [("UCtie", "T1", "1")]), page("channels_4", 2, 50, [("UCtie", "T2", "2")])]
    stream_table = SnapshotTable(spark, f"{root}/stream_table", RAW_CHANNELS)
    stream_table.publish(spark.createDataFrame(stored, RAW_CHANNELS))
    for row in pages:  # each page lands as its own file, in fetch order; the stream restarts each time
        spark.createDataFrame([row], CHANNEL_PAGES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run_channel_refresh_stream(spark, f"{root}/landing", stream_table, f"{root}/checkpoint", f"{root}/quarantine")
    for row in ties:
        spark.createDataFrame([row], CHANNEL_PAGES).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    run_channel_refresh_stream(spark, f"{root}/landing", stream_table, f"{root}/checkpoint", f"{root}/quarantine",
                               max_files_per_trigger=1)
    batch_table = SnapshotTable(spark, f"{root}/batch_table", RAW_CHANNELS)
    batch_table.publish(spark.createDataFrame(stored, RAW_CHANNELS))
    run_weekly_refresh(spark, spark.createDataFrame(pages + ties, CHANNEL_PAGES), batch_table)
    got, want = stream_table.read(), batch_table.read()
    assert same_rows(got, want)
    rows = {r.channel_id: r for r in got.collect()}
    assert rows["UCtie"].channel_name == "T2" and rows["UCa"].channel_name == "A4" and rows["UCb"].channel_name == "B"
    assert rows["UCnew"].channel_name == "N3" and rows["UCnew"].published_at == dt.datetime(2021, 1, 1)
    assert rows["UCa"].published_at == dt.datetime(2020, 1, 1)
    assert spark.read.parquet(f"{root}/quarantine").count() == 2  # the bad id and the '1.2K' counter
