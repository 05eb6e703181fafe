"""Column functions on small hand-built rows, including odd values."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import duration_seconds as plain_duration_seconds
from vidmart.functions import durations as d
from vidmart.functions.metrics import engagement_rate, popularity_tier, safe_ratio, subtitle_flag
from vidmart.functions.text import is_valid_channel_id, matched_terms, strip_unicode, title_is_clean
from vidmart.functions.topics import with_topic_columns

DURATIONS = [
    (None, 0), ("", 0), ("PT0S", 0), ("P0D", 0), ("junk", 0), ("P1W", 0), ("PT45S", 45), ("PT4M13S", 253),
    ("PT1H2M3S", 3723), ("P1DT2H3M4S", 93784), ("P1M", 60), ("PT1.5S", 5), ("P1Y2M3DT4H5M6S", 273726),
    ("P30000D", 2592000000), ("PT99999999999S", 0), ("pt5m3s", 0), ("PT0000000000000045S", 45),
    ("PT2147483647S", 2147483647), ("PT2147483648S", 0),
]


def test_duration_seconds(spark):
    df = spark.createDataFrame(DURATIONS, "raw string, want long")
    got = df.select("want", d.duration_seconds(F.col("raw")).alias("got")).collect()
    assert all(r.got == r.want for r in got), [r for r in got if r.got != r.want]
    assert all(plain_duration_seconds(raw) == want for raw, want in DURATIONS)


FORMATS = [
    (59, 0.98, 0.02, 0.0, "0:59", "59s", "Shorts (<1 мин)"),
    (60, 1.0, 0.02, 0.0, "1:00", "1m 0s", "Clips (1-5 мин)"),
    (450, 7.5, 0.12, 0.1, "7:30", "7m 30s", "Standarts (5-10 мин)"),
    (900, 15.0, 0.25, 0.2, "15:00", "15m 0s", "Longs (10-30 мин)"),
    (1800, 30.0, 0.5, 0.5, "30:00", "30m 0s", None),
    (3723, 62.05, 1.03, 1.0, "1:02:03", "1h 2m", None),
]


def test_duration_formats(spark):
    df = spark.createDataFrame([(f[0],) for f in FORMATS], "s long")
    got = d.with_all_formats(df, "s").collect()
    for row, want in zip(got, FORMATS):
        assert (row.s, row.minutes, row.hours, row.hours_minutes, row.human, row.human_short,
                row.duration_category) == want


def test_unknown_mode_keeps_seconds(spark):
    df = spark.createDataFrame([(42,)], "s long")
    assert df.select(d.formatted_duration(F.col("s"), "no_such_mode").alias("out")).first().out == 42
    parsed = spark.createDataFrame([("PT1M",)], "r string").select(d.duration_seconds(F.col("r")).alias("s"))
    assert parsed.select(d.formatted_duration(F.col("s"), "human").alias("out")).first().out == "1:00"


def test_popularity_tiers(spark):
    likes = [99, 100, 499, 500, 999, 1000, None]
    df = spark.createDataFrame([(x,) for x in likes], "l long")
    got = [r.t for r in df.select(popularity_tier(F.col("l")).alias("t")).collect()]
    assert got == ["normal", "good_start", "good_start", "popular", "popular", "viral", "normal"]


def test_ratio_and_engagement(spark):
    df = spark.createDataFrame([(0, 5), (10, 5), (None, 5)], "v long, l long")
    got = df.select(safe_ratio(F.col("l"), F.col("v")).alias("r"), engagement_rate(F.col("l"), F.col("v")).alias("e")).collect()
    assert (got[0].r, got[0].e) == (0.0, None)
    assert (got[1].r, got[1].e) == (0.5, 50.0)
    assert got[2].r == 0.0 and got[2].e is None


@pytest.mark.parametrize("title,ok", [
    ("Hello, world!", True), ("Новости 24", True), ("tab\there", True),
    ("Ёлка", False), ("café", False), ("a — b", False), ("emoji \U0001F600", False), ("", False), (None, False),
])
def test_title_charset(spark, title, ok):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(title_is_clean(F.trim(F.col("t"))).alias("ok")).first().ok is ok


def test_strip_unicode_and_ids(spark):
    # made-up channel names padded with assorted Unicode spaces
    df = spark.createDataFrame([("　 A  B \t\x1c",), ("  ",)], "n string")
    assert [r.s for r in df.select(strip_unicode(F.col("n")).alias("s")).collect()] == ["A  B", ""]
    ids = spark.createDataFrame([("UCa_b-1",), ("UC",), ("ucabc",), ("UCa\n",), ("UCé",), (None,)], "i string")
    assert [r.v for r in ids.select(is_valid_channel_id(F.col("i")).alias("v")).collect()] == [
        True, False, False, False, False, False]


def test_keyword_terms(spark):
    titles = [("Music! and NEWS",), ("musical newsroom",), ("Музыка news_x",), (None,), ("vlog/gaming",)]
    df = spark.createDataFrame(titles, "t string")
    got = [r.m for r in df.select(matched_terms(F.col("t")).alias("m")).collect()]
    assert got == [["news", "music"], [], [], [], ["vlog", "gaming"]]


def test_topic_columns(spark):
    rows = [('["https://b.example/x","https://a.example/y","https://b.example/z"]',), (None,), ("not json",),
            ('{"a": 1}',), ('["not a url", "https://C.Example.org/q"]',)]
    df = with_topic_columns(spark.createDataFrame(rows, "topic_categories string"))
    got = [(r.topic_domains, r.topic_categories_raw) for r in df.collect()]
    assert got[0][0] == ["b.example", "a.example"]
    assert got[0][1][0] == '"https://b.example/x"'
    assert got[1] == ([], []) and got[2] == ([], []) and got[3] == ([], [])
    assert got[4][0] == ["", "C.Example.org"]


def test_category_attributes(spark):
    from vidmart.operators.models import category_dim
    seed = spark.createDataFrame([(10, "Sci-Fi/Fantasy", "Entertainment", "TRUE", 1)],
                                 "category_id int, category_name string, category_group string, is_active string, priority int")
    r = category_dim(seed).first()
    assert (r.is_active_flag, r.is_mainstream_flag, r.is_top_category_flag, r.group_priority, r.short_name,
            r.primary_topic, r.is_short_name) == (1, 1, 1, 1, "Music", "Sci-Fi", 1)


def test_subtitle_flag_of_missing_caption(spark):
    df = spark.createDataFrame([(None,), (True,), (False,)], "c boolean")
    assert [r.f for r in df.select(subtitle_flag(F.col("c")).alias("f")).collect()] == [0, 1, 0]


def test_rejection_reasons(spark):
    from vidmart.operators.channels import with_rejection_reason
    rows = spark.createDataFrame([("UCa", "a", 1, 1, 1), ("bad", "b", 1, 1, 1), ("UCc", "", 1, 1, 1)],
                                 "channel_id string, channel_name string, view_count long, subscriber_count long, video_count long")
    assert [r.reason for r in with_rejection_reason(rows).collect()] == [None, "bad_id", "empty_name"]


def test_sum_by_key(spark):
    from vidmart.operators.rollups import sum_by_key
    mart = spark.createDataFrame([("k", 1, 100, 10, 1, 60.0, 0), ("k", 1, 100, 10, 1, 120.0, 1)],
                                 "key string, n long, total_views long, total_likes long, total_comments long, "
                                 "avg_duration_seconds double, videos_with_subtitles long")
    r = sum_by_key(mart, ["key"], "n", "rate").first()
    assert (r.n, r.total_views, r.avg_duration_seconds, r.rate, r.videos_with_subtitles) == (2, 200, 90.0, 10.0, 1)
