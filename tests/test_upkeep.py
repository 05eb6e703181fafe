"""Repair, purge and reports that use later lookups, against DuckDB SQL and small made-up pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import detail_item, search_body, search_item
from tests.oracle import assert_same_rows, duck
from vidmart.plans import reports, upkeep
from vidmart.plans.ingest import coverage_gaps
from vidmart.schemas import DETAIL_PAGES, RAW_VIDEOS, SEARCH_PAGES
from vidmart.sources.tables import read_table

T = dt.datetime(2026, 5, 10)
HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("job, sql", [
    (upkeep.vanished_video_purge, upkeep.VANISHED_VIDEOS_SQL), (upkeep.late_viral_videos, upkeep.LATE_VIRAL_VIDEOS_SQL),
    (reports.channel_profiles, reports.CHANNEL_PROFILES_SQL)], ids=["vanished", "late_viral", "profiles"])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


def test_a_second_purge_removes_nothing(spark, sf001):
    table, pages = upkeep.video_snapshots(spark, sf001), read_table(spark, sf001, "detail_pages")
    before = table.read().count()
    removed = spark.read.parquet(upkeep.run_vanished_purge(table, pages).removed).count()
    assert table.read().count() == before - removed
    assert spark.read.parquet(upkeep.run_vanished_purge(table, pages).removed).count() == 0


def lookup(hours, *items):
    return ("search_2026-05-10_a", hours, T + hours * HOUR, "", json.dumps({"items": list(items)}))


def test_repair_takes_the_first_usable_value_and_changes_nothing_else(spark):
    payload = json.dumps(search_item("v", "2026-05-09T10:00:00Z", "UCown", "own title"))
    def stored(video_id, channel=" ", views=0, duration="PT0S", caption=False, topics="[]", category=None, title=None):
        return (T, video_id, channel, None, title, views, 0, payload, 0, 0, 0, duration, caption, topics, category)
    videos = spark.createDataFrame([
        stored("bare"), stored("partly", "UCx", 7, None, True, "[]", "10", ""), stored("whole", "UCx", 7, "PT1S", True, "[]", "10"),
        stored("unknown")], RAW_VIDEOS)
    bad = detail_item("bare", views="1.2K", likes="5", duration=" ", category=None)
    pages = spark.createDataFrame([lookup(3, detail_item("bare", views="90", likes="9", topics=["http://a.example/x"])),
                                   lookup(1, bad), lookup(2, detail_item("partly", views="70", duration="PT2M"))], DETAIL_PAGES)
    repaired = upkeep.repaired_videos(videos, pages)
    rows = {r.video_id: r for r in repaired.collect()}
    bare = rows["bare"]
    assert (bare.view_count, bare.like_count, bare.duration_raw, bare.has_caption, bare.category_id) == (90, 5, "PT1M", True, "10")
    assert json.loads(bare.topic_categories) == ["http://a.example/x"]
    assert (bare.channel_id, bare.published_at, bare.title) == ("UCown", dt.datetime(2026, 5, 9, 10), "own title")
    assert (rows["partly"].view_count, rows["partly"].duration_raw, rows["partly"].title) == (7, "PT2M", "")
    assert rows["whole"].duration_raw == "PT1S" and rows["unknown"].duration_raw == "PT0S"
    again = upkeep.repaired_videos(repaired, pages)
    assert again.exceptAll(repaired).count() == 0 and again.count() == 4


def test_gaps_between_complete_and_cut_off_runs(spark):
    def run(day, pages):
        at = dt.datetime.fromisoformat(day) + dt.timedelta(days=1)
        return [(f"search_{day}_x", n, at + n * dt.timedelta(minutes=1) - dt.timedelta(minutes=1), body)
                for n, body in enumerate(pages, 1)]
    rows = [*run("2026-05-02", [search_body([search_item("a", "2026-05-02T05:00:00Z")], None)]),
            # cut off: the next page never came, so only the time since its oldest hit is covered
            *run("2026-05-03", [search_body([search_item("b", "2026-05-03T18:00:00Z"), search_item("c", "2026-05-03T12:00:00Z")])]),
            *run("2026-05-05", [None])]
    pages = spark.createDataFrame(rows, SEARCH_PAGES)
    day = lambda d, h=0: dt.datetime(2026, 5, d, h)
    found = sorted(map(tuple, coverage_gaps(pages, day(1), day(6)).collect()))
    assert found == [(day(1), day(2), 24.0), (day(3), day(3, 12), 12.0), (day(4), day(6), 48.0)]
    whole = coverage_gaps(pages.where(F.lit(False)), day(1), day(6)).collect()
    assert list(map(tuple, whole)) == [(day(1), day(6), 120.0)]


def test_forecast_follows_other_videos_and_never_the_own_lookups(spark):
    as_of = F.lit("2026-05-20 00:00:00").cast("timestamp_ntz")
    rows = [(f"v{i}", T, i) for i in range(100, 160)]
    videos = spark.createDataFrame(rows, "video_id string, load_ts timestamp_ntz, like_count long")

    def forecast(likes):
        """By id, after made-up lookups 200 hours after the load; one more comes after the forecast's time."""
        pages = [lookup(200, *(detail_item(v, likes=str(n)) for v, n in likes.items())), lookup(900, detail_item("v100", likes="1"))]
        found = upkeep.forecast_likes(videos, spark.createDataFrame(pages, DETAIL_PAGES), as_of)
        assert found.columns == [*videos.columns, "forecast_likes"]
        return {r["video_id"]: r["forecast_likes"] for r in found.collect()}

    doubled = {v: 2 * n + 1 for v, _, n in rows}
    usual = forecast(doubled)
    assert usual == pytest.approx(doubled)
    assert forecast(doubled | {"v107": 10**6})["v107"] == usual["v107"]
    assert forecast({}) == pytest.approx({v: n for v, _, n in rows})


def test_forecast_halves_the_error_of_frozen_likes(spark, sf01):
    looked_up = upkeep.detail_items(read_table(spark, sf01, "detail_pages"), collect_bad=True).groupBy("video_id").agg(
        F.max_by("like_count", "fetched_at").alias("likes"), F.max("fetched_at").alias("at"))
    stored = read_table(spark, sf01, "raw_videos").select("video_id", "load_ts")
    later = upkeep.like_forecast(spark, sf01).join(looked_up, "video_id").join(stored, "video_id").where("at > load_ts")
    frozen, forecast = later.agg(*(F.median(F.abs(F.log((1 + F.col(c)) / (1 + F.col("likes"))))) for c in (
        "likes_at_load", "forecast_likes"))).first()
    assert forecast <= max(0.1, frozen / 2)
