"""Model operators on hand-built rows: category dimension, joins, marts and rollups."""

import datetime as dt

from pyspark.sql import functions as F

from vidmart.operators import models as m
from vidmart.operators.rollups import channel_daily_rollup
from vidmart.schemas import CATEGORY_LIST

# made-up category list rows for the tests (ids and names chosen to hit each rule)
SEED = [
    (10, "Music", "Entertainment", "TRUE", 1), (17, "Sports", "Sports & Gaming", "TRUE", 3),
    (23, "Comedy", "Entertainment", "TRUE", 4), (34, "Comedy", "Entertainment", "TRUE", 22),
    (40, "Sci-Fi/Fantasy", "Entertainment", "true", 28), (28, "Science & Technology", "Education & News", " TRUE", 16),
    (47, "Podcasts", "Talk", None, None),
]


def test_category_dim(spark):
    dim = {r.category_id: r for r in m.category_dim(spark.createDataFrame(SEED, CATEGORY_LIST)).collect()}
    assert dim["10"].short_name == "Music" and dim["10"].is_top_category_flag == 1
    assert dim["40"].primary_topic == "Sci-Fi" and dim["40"].is_active_flag == 0
    assert dim["28"].is_short_name == 0 and dim["28"].is_active_flag == 0
    assert dim["47"].group_priority == 6 and dim["47"].is_mainstream_flag == 0
    assert dim["17"].group_priority == 2 and dim["17"].is_mainstream_flag == 1
    assert dim["10"].updated_at == dt.datetime(2026, 6, 1)


def _clean(spark, rows):
    schema = ("video_id string, channel_id string, published_at timestamp_ntz, title string, view_count long, "
              "like_count long, comment_count long, duration_seconds long, has_subtitles int, category_id string")
    return spark.createDataFrame(rows, schema)


def test_category_daily_merges_names_and_unknown_ids(spark):
    day = dt.datetime(2026, 5, 1, 10)
    clean = _clean(spark, [("a", "c", day, "t", 10, 1, 0, 60, 1, "23"), ("b", "c", day, "t", 20, 2, 0, 0, 0, "34"),
                           ("x", "c", day, "t", 5, 1, 0, 0, 0, "99"), ("y", "c", day, "t", 5, 1, 0, 0, 0, None),
                           ("z", "c", day, "t", 5, 1, 0, 0, 0, " 10")])
    dim = m.category_dim(spark.createDataFrame(SEED, CATEGORY_LIST))
    with_cat = m.attach_category(clean, dim)
    assert with_cat.count() == 5
    rows = {r.category_name: r for r in m.category_daily(with_cat).collect()}
    assert rows["Comedy"].video_count == 2 and rows["Comedy"].total_views == 30
    assert rows["Comedy"].avg_duration_seconds == 30.0
    assert rows[""].video_count == 2  # '99' and ' 10' are unmatched; the null id is excluded


def test_channel_rollup_weights_means(spark):
    day = dt.datetime(2026, 5, 1, 10)
    clean = _clean(spark, [("a", "c", day, "t1", 100, 10, 0, 60, 0, "10"), ("b", "c", day, "t2", 100, 10, 0, 120, 0, "10")])
    daily = m.channel_daily(clean)
    assert daily.count() == 2
    r = channel_daily_rollup(daily).first()
    assert (r.videos_count, r.total_views, r.avg_duration_seconds, r.engagement_rate_percentage) == (2, 200, 90.0, 10.0)
    assert daily.agg(F.sum("total_views")).first()[0] == 200


def test_recent_bound_inclusive(spark):
    as_of = dt.datetime(2026, 6, 1)
    rows = [("edge", "c", as_of - dt.timedelta(days=2), "t", 1, 1, 0, 0, 0, None),
            ("future", "c", as_of + dt.timedelta(days=3), "t", 1, 1, 0, 0, 0, None),
            ("old", "c", as_of - dt.timedelta(days=2, seconds=1), "t", 1, 1, 0, 0, 0, None)]
    got = {r.video_id for r in m.recent_videos(_clean(spark, rows), as_of, 2).collect()}
    assert got == {"edge", "future"}
