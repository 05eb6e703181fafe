"""Global ranking against a brute-force numbering; report jobs against their DuckDB SQL;
approximate queries within their stated error."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from vidmart.operators.ranking import exact_medians, global_rank, top_k_rank
from vidmart.plans import checks, models as pm, reports as pr


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 101).alias("k"))
    order = [F.col("k").desc(), F.col("id").asc()]
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    for n in (7, None):
        got = global_rank(df, order, num_partitions=n).select("id", "rank")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    top = top_k_rank(df, order, 10).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))


SQL_CASES = [
    (pr.load_lag_daily, pr.LOAD_LAG_DAILY_SQL), (pr.daily_load_volume, pr.DAILY_LOAD_VOLUME_SQL),
    (pr.topic_domain_daily, pr.TOPIC_DOMAIN_DAILY_SQL), (pr.duration_bucket_daily, pr.DURATION_BUCKET_DAILY_SQL),
    (pr.viral_by_category, pr.VIRAL_BY_CATEGORY_SQL), (pr.top_channels_by_views, pr.TOP_CHANNELS_BY_VIEWS_SQL),
    (pr.category_engagement_trend, pr.CATEGORY_ENGAGEMENT_TREND_SQL),
    (pr.breakout_videos, pr.BREAKOUT_VIDEOS_SQL), (pr.rising_title_words, pr.RISING_TITLE_WORDS_SQL),
    (checks.model_tests, checks.MODEL_TESTS_SQL), (checks.not_null_checks, checks.NOT_NULL_CHECKS_SQL),
    (checks.negative_view_rows, checks.NEGATIVE_VIEW_ROWS_SQL),
    (checks.engagement_out_of_range, checks.ENGAGEMENT_OUT_OF_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_report_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


def test_channel_reach_within_error(spark, sf01):
    got = {r.published_date: r.estimated_channels for r in pr.approx_daily_channel_reach(spark, sf01).collect()}
    exact = {r.d: r.n for r in pm.clean(spark, sf01).groupBy(F.to_date("published_at").alias("d"))
             .agg(F.count_distinct("channel_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] == n if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_view_quantiles_rank_error(spark, sf01):
    got = {r.category_name: r for r in pr.approx_view_quantiles_by_category(spark, sf01).collect()}
    views = {}
    for r in pm.with_category(spark, sf01).select("category_name", "view_count").collect():
        views.setdefault(r.category_name, []).append(r.view_count)
    for name, vals in views.items():
        vals.sort()
        n = len(vals)
        assert got[name].videos == n
        for q, v in [(0.5, got[name].p50), (0.9, got[name].p90), (0.99, got[name].p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_hot_channels_bounds(spark, sf01):
    got = {r.channel_id: r.estimated_rows for r in pr.approx_hot_channels(spark, sf01).collect()}
    v = spark.read.parquet(f"{sf01}/raw_videos.parquet")
    n = v.count()
    exact = {r.channel_id: r["count"] for r in v.groupBy("channel_id").count().collect()}
    for cid, c in exact.items():
        if c >= 0.01 * n:
            assert cid in got and abs(got[cid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert cid not in got


def test_exact_medians_of_one_huge_and_many_small_groups(spark):
    rows = [("huge", i * 7919 % 1000 // 3, i) for i in range(2001)] + [(f"k{i % 9}", i % 5, i) for i in range(58)]
    df = spark.createDataFrame(rows + [(None, 1, 1), ("k0", None, 99)], "k string, v long, t long").repartition(5)
    want = {k: float(statistics.median(v for key, v, _ in rows if key == k)) for k in {r[0] for r in rows}}
    assert {r.k: r.median for r in exact_medians(df, "k", "v", "t").collect()} == want


def test_rising_words_count_each_video_once_and_take_empty_periods(spark):
    now, before = dt.datetime(2026, 5, 30), dt.datetime(2026, 5, 20)
    rows = [(now, "News news, NEWS"), (now, "old don't"), (before, "old"), (before, "news old"), (before, "old"),
            (dt.datetime(2026, 6, 1), "future"), (dt.datetime(2026, 5, 18), "first"), (dt.datetime(2026, 5, 17), "past")]
    df = spark.createDataFrame(rows, "published_at timestamp_ntz, title string")
    found = {r.word: tuple(r)[1:] for r in pr.rising_words(df, "2026-06-01 00:00:00").collect()}
    assert found == {"news": (1, 1, 0.5, 0.25), "don": (1, 0, 0.5, 0.0), "t": (1, 0, 0.5, 0.0)}
    alone = pr.rising_words(df.where(F.col("published_at") == F.lit(now)), "2026-06-01 00:00:00").collect()
    assert {r.word: r.share_before for r in alone} == dict.fromkeys(["news", "old", "don", "t"], 0.0)
    assert pr.rising_words(df.limit(0), "2026-06-01 00:00:00").count() == 0


def test_hot_values_among_many_rare_ones(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 50 == 0, F.lit("a")).when(F.col("id") % 80 == 1, F.lit("")).when(F.col("id") % 90 == 2, None)
        .when(F.col("id") % 150 == 3, F.lit("rare")).otherwise(F.col("id").cast("string")).alias("k"))
    want = {r.k: r["count"] for r in df.groupBy("k").count().where("count >= 2000").collect()}
    assert {r.k: r.rows for r in pr.hot_values(df, "k", 0.01).collect()} == want and {"", None, "a"} == set(want)
    assert pr.hot_values(df.limit(0), "k", 0.01).count() == 0


def test_merged_sketches_count_channels_of_several_days_once(spark, sf01):
    clean = pm.clean(spark, sf01)
    month = F.trunc("published_date", "month").alias("month")
    found = {r.month: r.estimated_channels for r in pr.channel_reach(pr.channel_sketches(clean), month).collect()}
    exact = clean.groupBy(F.trunc("published_at", "month").alias("month")).agg(F.count_distinct("channel_id").alias("n"))
    assert found == {r.month: r.n for r in exact.collect()}
