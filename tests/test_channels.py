"""Channel refresh: normalization, validation, newer-wins merge, reports and prune."""

import datetime as dt
import json

from pyspark.sql import functions as F

from vidmart.operators import channels as ch
from vidmart.sources.tables import read_table
from tests.oracle import assert_same_rows, duck
from vidmart.plans.channels import (
    CHANNEL_HISTORY_SQL, channel_history, channel_quarantine, channel_refresh_report, channel_snapshots, publish_merge,
    quarantine_rejects, run_channel_upsert, run_stale_prune, run_weekly_refresh, upsert_channels,
)
from vidmart.schemas import CHANNEL_BATCH, CHANNEL_PAGES, RAW_CHANNELS
from vidmart.session import new_run_dir
from vidmart.sinks.tables import SnapshotTable
from vidmart.sources.pages import read_channel_items

T = dt.datetime(2026, 3, 7, 3, 0)
DAY = dt.timedelta(days=1)


def stored(spark):
    # made-up stored channel rows
    return spark.createDataFrame([
        ("UCold", "Old", "d", dt.datetime(2020, 1, 1), "US", 1, 1, 1, T),
        ("UCsame", "Same", "d", dt.datetime(2020, 1, 1), None, 1, 1, 1, T),
        ("UCnew", "New", "d", dt.datetime(2020, 1, 1), None, 1, 1, 1, T),
    ], RAW_CHANNELS)


def test_upsert_older_equal_newer(spark):
    batch = spark.createDataFrame([
        ("UCold", "Older", None, "2021-01-01T00:00:00Z", "FR", 5, 5, 5, T - DAY),
        ("UCsame", "Same2", None, "2021-01-01T00:00:00Z", "FR", 5, 5, 5, T),
        ("UCnew", "Newer", None, "2021-01-01T00:00:00Z", "FR", None, 7, 7, T + DAY),
        ("UCnew", "Newer but lower", None, None, None, 9, 9, 9, T),
        ("UCins", "Inserted", None, "2021-01-01T00:00:00Z", None, None, None, None, T),
        ("uc_bad", "Bad", None, None, None, 1, 1, 1, T), ("UCx\n", "Bad", None, None, None, 1, 1, 1, T),
        ("UCempty", "", None, None, None, 1, 1, 1, T), (None, "x", None, None, None, 1, 1, 1, T),
    ], CHANNEL_BATCH)
    table = SnapshotTable(spark, new_run_dir(spark, "test_channels"), RAW_CHANNELS)
    table.publish(stored(spark))
    report = run_channel_upsert(spark, table, batch)
    rejects = spark.read.parquet(report.rejects).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejects} == {"bad_id": 2, "empty_name": 1, "missing_id": 1}
    assert (report.inserted, report.updated, report.unchanged) == (1, 1, 2)
    rows = {r.channel_id: r for r in table.read().collect()}
    assert rows["UCold"].channel_name == "Old" and rows["UCsame"].channel_name == "Same"
    assert rows["UCnew"].channel_name == "Newer" and rows["UCnew"].view_count == 0
    assert rows["UCnew"].published_at == dt.datetime(2020, 1, 1) and rows["UCnew"].description == ""
    assert rows["UCins"].published_at == dt.datetime(2021, 1, 1) and rows["UCins"].subscriber_count == 0
    assert set(rows) == {"UCold", "UCsame", "UCnew", "UCins"}
    again = publish_merge(table, ch.batch_winners(batch))
    assert (again.inserted, again.updated) == (0, 0)


def test_prune_names_the_removed_channels(spark, sf001):
    table = SnapshotTable(spark, new_run_dir(spark, "test_prune"), RAW_CHANNELS, base=f"{sf001}/raw_channels.parquet")
    before = table.read().select("channel_id")
    report = run_stale_prune(spark, table, read_table(spark, sf001, "raw_videos"), "2026-06-01", 10)
    removed = spark.read.parquet(report.removed)
    assert removed.count() > 0
    assert {r[0] for r in removed.collect()} == {r[0] for r in before.subtract(table.read().select("channel_id")).collect()}


def test_constraint_violations(spark):
    batch = spark.createDataFrame([("UCa_b-1", "n", None, None, None, 1, 1, 1, T),
                                   (None, None, None, None, None, 1, 1, 1, T),
                                   ("UC", "n", None, None, None, 1, 1, 1, T)], CHANNEL_BATCH)
    got = sorted((r.rule, r.channel_id) for r in ch.constraint_violations(batch).collect())
    assert got == [("bad_id", "UC"), ("null_id", None), ("null_name", None)]


def _channel_pages(spark):
    def body(items):
        return json.dumps({"items": items})
    def item(cid, title="  Name\u3000", views="10"):
        return {"id": cid,
                "snippet": {"title": title, "description": "x" * 1500, "publishedAt": "2020-01-01T00:00:00Z"},
                "statistics": {"viewCount": views, "subscriberCount": "3", "hiddenSubscriberCount": False}}

    return spark.createDataFrame([
        ("channels_a", 1, T, "UCold,UCnew,UCgone", body([item("UCold"), item("UCnew", views="1.2K")])),
        ("channels_a", 2, T, "UCfresh", None),
        ("channels_b", 1, T + DAY, "UCnew,UCfresh", body([item("UCnew"), item("UCfresh", title=" ")])),
    ], CHANNEL_PAGES)


def test_normalize_and_validate(spark):
    # made-up channel responses: padded titles, an over-long description, a counter like '1.2K'
    items = ch.with_rejection_reason(ch.normalize_channels(read_channel_items(_channel_pages(spark))))
    rows = {(r.run_id, r.channel_id): r for r in items.collect()}
    ok = rows[("channels_a", "UCold")]
    assert (ok.channel_name, len(ok.description), ok.video_count, ok.reason) == ("Name", 1000, 0, None)
    assert rows[("channels_a", "UCnew")].reason == "bad_counter"
    assert rows[("channels_b", "UCfresh")].reason == "empty_name"


def test_refresh_report_and_coverage(spark):
    pages = _channel_pages(spark)
    valid = ch.with_rejection_reason(ch.normalize_channels(read_channel_items(pages))).where("reason IS NULL")
    report = {r.run_id: r for r in ch.refresh_report(pages, valid, stored(spark)).collect()}
    # run a: UCold item is as old as the stored row (not newer); run b updates UCnew
    assert (report["channels_a"].requested, report["channels_a"].processed) == (4, 0)
    assert report["channels_a"].nothing_processed and report["channels_a"].low_rate
    assert (report["channels_b"].processed, report["channels_b"].success_rate) == (1, 50.0)
    cov = {(r.run_id, r.batch_no): r for r in ch.batch_coverage(pages).collect()}
    assert (cov[("channels_a", 1)].requested, cov[("channels_a", 1)].returned, cov[("channels_a", 1)].failed) == (3, 2, False)
    assert cov[("channels_a", 2)].failed and cov[("channels_a", 2)].returned == 0
    miss = {(r.run_id, r.batch_no): r for r in ch.missing_ids(pages).collect()}
    assert miss[("channels_a", 1)].sample == ["UCgone"] and miss[("channels_a", 2)].missing_count == 1


def test_report_rates(spark):
    def rate(p, q):
        return spark.range(1).select((F.lit(p) / F.lit(q) * 100.0).alias("r")).first().r
    assert rate(240, 300) == 80.0 and rate(239, 300) < 80.0


def test_prune_cutoff(spark):
    as_of = dt.datetime(2026, 6, 1)
    cutoff = as_of - dt.timedelta(days=90)
    chans = spark.createDataFrame([
        ("UCa", "a", "", None, None, 0, 0, 0, cutoff - DAY),   # newest video exactly at the cutoff: removed
        ("UCb", "b", "", None, None, 0, 0, 0, cutoff),         # loaded exactly at the cutoff: kept
        ("UCc", "c", "", None, None, 0, 0, 0, cutoff - DAY),   # video after the cutoff: kept
    ], RAW_CHANNELS)
    videos = spark.createDataFrame([("UCa", cutoff), ("UCc", cutoff + dt.timedelta(seconds=1))],
                                   "channel_id string, published_at timestamp_ntz")
    flagged = {r.channel_id: r.stale for r in ch.prune_stale_channels(chans, videos, as_of, 90).collect()}
    assert flagged == {"UCa": True, "UCb": False, "UCc": False}


def test_channel_stats_empty(spark):
    r = ch.channel_stats(spark.createDataFrame([], RAW_CHANNELS)).first()
    assert (r.total_channels, r.unique_countries, r.channels_without_name, r.last_updated, r.avg_subscribers) == (
        0, 0, 0, None, 0.0)


def test_weekly_refresh_reports_its_runs(spark, sf001):
    report = run_weekly_refresh(spark, read_table(spark, sf001, "channel_pages"), channel_snapshots(spark, sf001))
    runs, expected = spark.read.parquet(report.runs), channel_refresh_report(spark, sf001)
    assert sorted(runs.collect()) == sorted(expected.collect())
    assert runs.agg(F.sum("processed")).first()[0] >= report.inserted + report.updated > 0


def test_versions_join_equal_neighbours_and_leave_no_gaps(spark):
    def staged(cid, name, at, views=1, text="d"):
        return (cid, name, text, None, "US", views, 1, 1, at)
    # made-up stagings: an older version, an equal load time, two equal refreshes, then a change and back
    batch = spark.createDataFrame([
        staged("UCold", "Before", T - DAY), staged("UCold", "Ignored", T), staged("UCold", "Old", T + DAY),
        staged("UCold", "Next", T + 2 * DAY), staged("UCold", "Next", T + 3 * DAY), staged("UCold", "Old", T + 4 * DAY),
        staged("UCold", "Old", T + 4 * DAY), staged("UCins", "B", T, None, None), staged("UCins", "A", T),
        staged("bad", "x", T)], CHANNEL_BATCH)
    rows = ch.channel_versions(stored(spark), batch).orderBy("channel_id", "valid_from").collect()
    found = [(r.channel_name, r.valid_from, r.valid_to, r.is_current) for r in rows if r.channel_id == "UCold"]
    assert found == [("Before", T - DAY, T, False), ("Old", T, T + 2 * DAY, False),
                     ("Next", T + 2 * DAY, T + 4 * DAY, False), ("Old", T + 4 * DAY, None, True)]
    assert [(r.channel_name, r.description, r.view_count) for r in rows if r.channel_id == "UCins"] == [("B", "", 0)]


def test_history_matches_sql_and_its_current_versions_the_upsert(spark, sf01):
    history = channel_history(spark, sf01)
    assert_same_rows(history, duck(sf01), CHANNEL_HISTORY_SQL)
    values = ["channel_id", *ch.VERSION_VALUES]
    current, stored_after = history.where("is_current").select(*values), upsert_channels(spark, sf01).select(*values)
    assert current.exceptAll(stored_after).count() == 0 and stored_after.exceptAll(current).count() == 0


def test_quarantine_is_the_same_in_any_order_and_after_replays(spark):
    pages = _channel_pages(spark)
    runs = [pages.where(F.col("run_id") == r) for r in ("channels_a", "channels_b")]
    tables = []
    for order in (runs, [*reversed(runs), *runs, pages.union(pages)]):
        table = channel_quarantine(spark)
        added = [quarantine_rejects(table, run) for run in order]
        assert sum(added) == 2 and not any(added[2:])
        tables.append(sorted(map(tuple, table.read().collect())))
    assert tables[0] == tables[1] == [
        ("channels_a", 1, 1, T, "bad_counter", "UCnew", "  Name\u3000", "1.2K", "3", None),
        ("channels_b", 1, 1, T + DAY, "empty_name", "UCfresh", " ", "10", "3", None)]
