"""Property tests: duration parsing inverts generated durations; rollups preserve totals."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidmart.functions.durations import duration_seconds
from vidmart.operators.rollups import channel_daily_rollup

PARTS = st.tuples(st.integers(0, 40000), st.integers(0, 99), st.integers(0, 99), st.integers(0, 99),
                  st.booleans(), st.booleans(), st.booleans(), st.booleans())


def render(d, h, m, s, with_d, with_h, with_m, with_s):
    text = "P" + (f"{d}D" if with_d else "") + "T" + (f"{h}H" if with_h else "") + \
        (f"{m}M" if with_m else "") + (f"{s}S" if with_s else "")
    seconds = 86400 * d * with_d + 3600 * h * with_h + 60 * m * with_m + s * with_s
    return text, seconds


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PARTS, min_size=1, max_size=60))
def test_duration_parse_inverts_rendering(spark, parts):
    rows = [render(*p) for p in parts]
    df = spark.createDataFrame(rows, "text string, want long")
    bad = df.where(duration_seconds(F.col("text")) != F.col("want")).count()
    assert bad == 0


MART_ROW = st.tuples(st.sampled_from(["UCa", "UCb", "UCc"]), st.sampled_from(["t1", "t2", "t3"]),
                     st.integers(0, 3), st.integers(1, 5), st.integers(0, 10**6), st.integers(0, 10**4),
                     st.integers(0, 100), st.floats(0, 5000, allow_nan=False), st.integers(0, 5))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MART_ROW, min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2])))
def test_rollup_preserves_totals(spark, rows):
    data = [(c, t, dt.date(2026, 5, 1) + dt.timedelta(days=d), n, v, lk, cm, avg, min(sub, n))
            for c, t, d, n, v, lk, cm, avg, sub in rows]
    mart = spark.createDataFrame(data, "channel_id string, title string, published_date date, videos_count long, "
                                       "total_views long, total_likes long, total_comments long, "
                                       "avg_duration_seconds double, videos_with_subtitles long")
    rolled = channel_daily_rollup(mart)
    cols = ["videos_count", "total_views", "total_likes", "total_comments", "videos_with_subtitles"]
    weighted = F.sum(F.col("avg_duration_seconds") * F.col("videos_count")).alias("d")
    before = mart.agg(*[F.sum(c).alias(c) for c in cols], weighted).first()
    after = rolled.agg(*[F.sum(c).alias(c) for c in cols], weighted).first()
    assert all(before[c] == after[c] for c in cols)
    assert abs(before["d"] - after["d"]) <= 1e-6 * max(1.0, abs(before["d"]))
    assert rolled.count() == mart.select("channel_id", "published_date").distinct().count()
