"""Reporting jobs over the stored videos, the clean model and the marts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidmart.functions.durations import duration_category
from vidmart.functions.text import title_words
from vidmart.operators import models as m
from vidmart.operators.models import ts_literal
from vidmart.operators.ranking import exact_medians, maybe_broadcast, top_k_rank
from vidmart.operators.rollups import category_daily_rollup
from vidmart.plans import models as pm
from vidmart.plans.models import CLEAN_ROWS_SQL, CLEAN_VIDEOS_SQL, ROWS_WITH_CATEGORY_SQL
from vidmart.session import checkpointed
from vidmart.sources.tables import read_table

HOT_SHARE = 0.01
QUANTILE_ACCURACY = 10000  # rank error at most n / 10000
TREND_DAYS = 7
SKETCH_LOG_SIZE = 14  # a distinct-count sketch keeps up to 2 ** 14 hashes
SKETCH_ITEMS = 16384  # values that a frequency sketch keeps track of


def _hours_between(start, end):
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return micros / F.lit(3_600_000_000.0)


def load_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publish day: videos, arrivals later than a day, mean and maximum lag in hours."""
    v = pm.staged(spark, data_dir).where(F.col("published_at").isNotNull())
    lag = _hours_between(F.col("published_at"), F.col("load_ts"))
    return (v.select(F.to_date("published_at").alias("published_date"), lag.alias("lag"))
             .groupBy("published_date")
             .agg(F.count(F.lit(1)).alias("videos"), F.count_if(F.col("lag") > 24).alias("late_videos"),
                  F.avg("lag").alias("avg_lag_hours"), F.max("lag").alias("max_lag_hours")))


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: videos stored, distinct channels, and videos published on an earlier day."""
    v = pm.staged(spark, data_dir).withColumn("load_date", F.to_date("load_ts"))
    return v.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.count_if(F.to_date("published_at") < F.col("load_date")).alias("backfilled"))


def topic_domain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic host and publish day: clean videos carrying it and their views."""
    c = pm.clean(spark, data_dir)
    exploded = c.select(F.explode("topic_domains").alias("topic_domain"),
                        F.to_date("published_at").alias("published_date"), "view_count")
    return exploded.groupBy("topic_domain", "published_date").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views"))


def duration_bucket_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per length category (null from 30 minutes on) and publish day: videos, views, mean duration."""
    c = pm.clean(spark, data_dir)
    return (c.select(duration_category(F.col("duration_seconds")).alias("duration_category"),
                     F.to_date("published_at").alias("published_date"), "view_count", "duration_seconds")
             .groupBy("duration_category", "published_date")
             .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("total_views"),
                  F.avg("duration_seconds").alias("avg_duration_seconds")))


def viral_by_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` clean videos by likes per category name.

    The filter on row_number lets Spark keep only the top k rows per category in
    every task before the shuffle, so a category holding a large share of all
    videos never moves into one task whole.
    """
    v = pm.with_category(spark, data_dir).where(F.col("like_count").isNotNull())
    w = Window.partitionBy("category_name").orderBy(F.desc("like_count"), F.asc("video_id"))
    ranked = v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category_name", F.col("rank").cast("int").alias("rank"), "video_id", "channel_id",
                         "like_count", "view_count", F.to_date("published_at").alias("published_date"))


def top_channels_by_views(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` channels with the most views over clean videos, with their stored name."""
    per_channel = pm.clean(spark, data_dir).groupBy("channel_id").agg(
        F.sum("view_count").alias("total_views"), F.count(F.lit(1)).alias("videos"))
    # written, as it is read twice below
    top = checkpointed(top_k_rank(per_channel, [F.desc("total_views"), F.asc("channel_id")], k))
    # the top list has at most k rows: broadcast it (k permitting) to pick names from the channel table
    names = (read_table(spark, data_dir, "raw_channels").select("channel_id", "channel_name")
             .join(maybe_broadcast(top.select("channel_id"), k), "channel_id", "left_semi"))
    return top.join(maybe_broadcast(names, k), "channel_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "channel_id", "channel_name", "total_views", "videos")


def category_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category name and day, trailing seven-calendar-day views, likes and engagement.

    The window runs over the daily rollup, one row per category and day."""
    rollup = category_daily_rollup(m.category_daily(pm.with_category(spark, data_dir)))
    day = F.unix_date("published_date")
    w = Window.partitionBy("category_name").orderBy(day).rangeBetween(-(TREND_DAYS - 1), 0)
    out = rollup.select("category_name", "published_date",
                        F.sum("total_views").over(w).alias("views_7d"),
                        F.sum("total_likes").over(w).alias("likes_7d"))
    return out.withColumn("engagement_7d", F.try_divide(F.col("likes_7d").cast("double"),
                                                        F.col("views_7d").cast("double")) * 100.0)


def channel_sketches(clean: DataFrame) -> DataFrame:
    """Per publish day a mergeable sketch of the channels that published, to be kept or merged by ``channel_reach``."""
    # a sketch skips empty texts, but an empty channel id counts
    marked = F.concat(F.lit("c"), F.col("channel_id"))
    return (clean.groupBy(F.to_date("published_at").alias("published_date"))
            .agg(F.theta_sketch_agg(marked, SKETCH_LOG_SIZE).alias("channels")))


def channel_reach(sketches: DataFrame, *by: Column | str) -> DataFrame:
    """Estimated distinct channels for each group of sketches, e.g. for each week.

    Exact up to 2 ** SKETCH_LOG_SIZE channels, beyond that within 5 % (six standard errors).
    """
    merged = sketches.groupBy(*by).agg(F.theta_union_agg("channels", SKETCH_LOG_SIZE).alias("_all"))
    return merged.select("*", F.theta_sketch_estimate("_all").cast("double").alias("estimated_channels")).drop("_all")


def approx_daily_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels per publish day, from one sketch per task and day instead of all their ids."""
    return channel_reach(channel_sketches(pm.clean(spark, data_dir)), "published_date")


def approx_view_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of views per category from a mergeable quantile sketch."""
    v = pm.with_category(spark, data_dir)
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = v.groupBy("category_name").agg(F.count(F.lit(1)).alias("videos"), q.alias("_q"))
    return out.select("category_name", "videos", *[F.col("_q")[i].cast("long").alias(n)
                                                    for i, n in enumerate(["p50", "p90", "p99"])])


def hot_values(df: DataFrame, col: str, share: float) -> DataFrame:
    """The values of a text column that hold at least ``share`` of the rows, with their exact row count.

    A sketch of bounded size names the candidates: its error, 3.5 / SKETCH_ITEMS of
    all rows at most, is far below ``share``, so it misses none. Only these few are
    then counted, and no other value is ever shuffled. Null is a value.
    """
    marked = F.coalesce(F.concat(F.lit("="), F.col(col)), F.lit("null")).alias("_marked")
    rows, k = df.select(marked), math.ceil(1.1 / share)
    found = rows.agg(F.expr(f"approx_top_k(_marked, {k}, {SKETCH_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_n"))
    top, n = found.first()
    candidates = [item["item"] for item in top or []]
    counted = rows.where(F.col("_marked").isin(candidates)).groupBy("_marked").agg(F.count(F.lit(1)).alias("rows"))
    value = F.when(F.col("_marked") != "null", F.expr("substring(_marked, 2)"))
    return counted.where(F.col("rows") >= share * n).select(
        value.alias(col), "rows", (F.col("rows") / F.lit(n)).alias("share"))


def approx_hot_channels(spark: SparkSession, data_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Channels holding at least ``share`` of stored videos (null is a key), with their share."""
    found = hot_values(read_table(spark, data_dir, "raw_videos"), "channel_id", share)
    return found.withColumnRenamed("rows", "estimated_rows")


def breakout_videos(spark: SparkSession, data_dir: str, min_ratio: float = 10) -> DataFrame:
    """Clean videos with at least ``min_ratio`` times the median views of their channel."""
    v = pm.clean(spark, data_dir).where(F.trim("channel_id") != "").select(
        "video_id", "channel_id", "title", "published_at", "view_count")
    medians = exact_medians(v, "channel_id", "view_count", "video_id", "channel_median_views")
    ratio = F.col("view_count") / F.col("channel_median_views")
    return (v.join(medians.where("channel_median_views > 0"), "channel_id").withColumn("view_ratio", ratio)
            .where(F.col("view_ratio") >= min_ratio)
            .select("video_id", "channel_id", "title", "published_at", "view_count", "channel_median_views", "view_ratio"))


def rising_words(videos: DataFrame, as_of, days: int = TREND_DAYS) -> DataFrame:
    """Title words that a larger share of the videos uses in the last ``days`` days than in as many before.

    Both periods are counted in one scan. Each video adds its words and one null,
    whose counts are the totals.
    """
    end = ts_literal(as_of)
    middle, start = end - F.make_dt_interval(F.lit(days)), end - F.make_dt_interval(F.lit(2 * days))
    seen = videos.where((F.col("published_at") >= start) & (F.col("published_at") < end)).select(
        (F.col("published_at") >= middle).alias("now"),
        F.explode(F.array_append(title_words(F.col("title")), F.lit(None).cast("string"))).alias("word"))
    counts = checkpointed(seen.groupBy("word").agg(F.count_if("now").alias("videos"),
                                                   F.count_if(~F.col("now")).alias("videos_before")))
    totals = counts.where("word is null").select(F.col("videos").alias("_now"), F.col("videos_before").alias("_before"))

    def part(n: str, total: str) -> Column:
        return F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(total).cast("double")), F.lit(0.0))
    return (counts.where("word is not null").crossJoin(F.broadcast(totals))  # one row
            .select("word", "videos", "videos_before", part("videos", "_now").alias("share"),
                    part("videos_before", "_before").alias("share_before"))
            .where("share > share_before"))


def rising_title_words(spark: SparkSession, data_dir: str, as_of=m.DEFAULT_AS_OF, days: int = TREND_DAYS) -> DataFrame:
    """Words that more titles use this week than last, new ones included."""
    return rising_words(pm.clean(spark, data_dir), as_of, days)


def channel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored channel or channel with clean videos: who it is and how its videos perform.

    Videos are first added up per channel and category, so a channel with very many
    of them costs a few rows per task in the shuffle.
    """
    v = pm.with_category(spark, data_dir).where(F.trim("channel_id") != "")
    zero = F.lit(0).cast("long")
    counters = {"total_views": "view_count", "total_likes": "like_count", "total_comments": "comment_count"}
    parts = v.groupBy("channel_id", "category_name").agg(
        F.count(F.lit(1)).alias("videos"), *(F.sum(F.coalesce(c, zero)).alias(n) for n, c in counters.items()),
        F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"))
    main = F.min(F.when(F.col("category_name") != "", F.struct((-F.col("videos")).alias("below"), "category_name")))
    added = ["videos", *counters]
    own = parts.groupBy("channel_id").agg(
        *(F.sum(c).alias(c) for c in added), F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"), main["category_name"].alias("main_category"))
    stored = read_table(spark, data_dir, "raw_channels").select("channel_id", "channel_name", "country", "subscriber_count")
    rate = F.try_divide(F.col("total_likes").cast("double"), F.col("total_views").cast("double")) * 100.0
    return stored.join(own, "channel_id", "full").select(
        "channel_id", "channel_name", "country", "subscriber_count", *(F.coalesce(c, zero).alias(c) for c in added),
        "first_published", "last_published", "main_category").select(
        "channel_id", "channel_name", "country", "subscriber_count", *added, rate.alias("engagement_rate_percent"),
        F.when(F.col("subscriber_count") > 0, F.col("total_views") / F.col("subscriber_count"))
        .alias("views_per_subscriber"), "first_published", "last_published", "main_category")


LOAD_LAG_DAILY_SQL = """SELECT published_at::DATE AS published_date, count(*) AS videos,
  count(*) FILTER (WHERE lag > 24) AS late_videos, avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours
FROM (SELECT published_at, (epoch_us(load_ts) - epoch_us(published_at)) / 3600000000.0 AS lag
      FROM raw_videos WHERE published_at IS NOT NULL) GROUP BY 1"""

DAILY_LOAD_VOLUME_SQL = """SELECT load_ts::DATE AS load_date, count(*) AS videos, count(DISTINCT channel_id) AS channels,
  count(*) FILTER (WHERE published_at::DATE < load_ts::DATE) AS backfilled
FROM raw_videos GROUP BY 1"""

TOPIC_DOMAIN_DAILY_SQL = f"""SELECT topic_domain, published_at::DATE AS published_date, count(*) AS videos,
  sum(view_count)::BIGINT AS total_views
FROM (SELECT unnest(topic_domains) AS topic_domain, published_at, view_count FROM ({CLEAN_ROWS_SQL}))
GROUP BY 1, 2"""

DURATION_BUCKET_DAILY_SQL = f"""SELECT CASE WHEN duration_seconds < 60 THEN 'Shorts (<1 мин)'
    WHEN duration_seconds < 300 THEN 'Clips (1-5 мин)' WHEN duration_seconds < 600 THEN 'Standarts (5-10 мин)'
    WHEN duration_seconds < 1800 THEN 'Longs (10-30 мин)' END AS duration_category,
  published_at::DATE AS published_date, count(*) AS videos, sum(view_count)::BIGINT AS total_views,
  avg(duration_seconds) AS avg_duration_seconds
FROM ({CLEAN_VIDEOS_SQL}) GROUP BY 1, 2"""

VIRAL_BY_CATEGORY_SQL = f"""SELECT category_name, rank::INTEGER AS rank, video_id, channel_id, like_count, view_count,
  published_date FROM (
  SELECT *, published_at::DATE AS published_date,
         row_number() OVER (PARTITION BY category_name ORDER BY like_count DESC, video_id) AS rank
  FROM ({ROWS_WITH_CATEGORY_SQL}) WHERE like_count IS NOT NULL) WHERE rank <= 10"""

TOP_CHANNELS_BY_VIEWS_SQL = f"""SELECT rank::INTEGER AS rank, t.channel_id, c.channel_name, total_views, videos FROM (
  SELECT channel_id, sum(view_count)::BIGINT AS total_views, count(*) AS videos,
         row_number() OVER (ORDER BY sum(view_count) DESC, channel_id) AS rank
  FROM ({CLEAN_ROWS_SQL}) GROUP BY channel_id) t
LEFT JOIN raw_channels c ON c.channel_id = t.channel_id WHERE rank <= 100"""

CATEGORY_ENGAGEMENT_TREND_SQL = f"""SELECT category_name, published_date,
  sum(total_views) OVER w AS views_7d, sum(total_likes) OVER w AS likes_7d,
  CASE WHEN sum(total_views) OVER w = 0 THEN NULL
       ELSE sum(total_likes) OVER w / sum(total_views) OVER w * 100 END AS engagement_7d
FROM (SELECT category_name, published_at::DATE AS published_date, sum(view_count)::BIGINT AS total_views,
        sum(like_count)::BIGINT AS total_likes
      FROM ({ROWS_WITH_CATEGORY_SQL}) WHERE category_id IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY category_name ORDER BY published_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

APPROX_HOT_CHANNELS_SQL = """SELECT channel_id, count(*) AS estimated_rows,
  count(*) / (SELECT count(*) FROM raw_videos) AS share
FROM raw_videos GROUP BY channel_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw_videos)"""

APPROX_DAILY_CHANNEL_REACH_SQL = f"""SELECT published_at::DATE AS published_date,
  count(DISTINCT channel_id)::DOUBLE AS estimated_channels
FROM ({CLEAN_ROWS_SQL}) GROUP BY 1"""

BREAKOUT_VIDEOS_SQL = f"""WITH v AS (SELECT * FROM ({CLEAN_ROWS_SQL}) WHERE trim(channel_id, ' ') <> ''),
m AS (SELECT channel_id, median(view_count::DOUBLE) AS channel_median_views FROM v GROUP BY 1)
SELECT video_id, v.channel_id, title, published_at, view_count, channel_median_views,
  view_count / channel_median_views AS view_ratio
FROM v JOIN m ON m.channel_id = v.channel_id
WHERE channel_median_views > 0 AND view_count / channel_median_views >= 10"""

RISING_TITLE_WORDS_SQL = f"""WITH v AS (
  SELECT video_id, title, published_at >= TIMESTAMP '2026-05-25' AS now FROM ({CLEAN_ROWS_SQL})
  WHERE published_at >= TIMESTAMP '2026-05-18' AND published_at < TIMESTAMP '2026-06-01'),
w AS (SELECT DISTINCT video_id, now, unnest(regexp_extract_all(lower(title), '[a-z0-9а-я]+')) AS word FROM v),
c AS (SELECT word, count(*) FILTER (WHERE now) AS videos, count(*) FILTER (WHERE NOT now) AS videos_before
      FROM w GROUP BY 1),
n AS (SELECT count(*) FILTER (WHERE now) AS n, count(*) FILTER (WHERE NOT now) AS b FROM v)
SELECT * FROM (SELECT word, videos, videos_before, coalesce(videos / nullif(n, 0), 0.0) AS share,
                      coalesce(videos_before / nullif(b, 0), 0.0) AS share_before FROM c, n)
WHERE share > share_before"""

CHANNEL_PROFILES_SQL = f"""WITH v AS (SELECT * FROM ({ROWS_WITH_CATEGORY_SQL}) WHERE trim(channel_id, ' ') <> ''),
t AS (SELECT channel_id, count(*) AS videos, sum(view_count)::BIGINT AS total_views,
        coalesce(sum(like_count), 0)::BIGINT AS total_likes, coalesce(sum(comment_count), 0)::BIGINT AS total_comments,
        min(published_at) AS first_published, max(published_at) AS last_published FROM v GROUP BY 1),
c AS (SELECT channel_id, category_name, row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, category_name) AS n
      FROM v WHERE category_name <> '' GROUP BY 1, 2)
SELECT coalesce(r.channel_id, t.channel_id) AS channel_id, channel_name, country, subscriber_count,
  coalesce(videos, 0) AS videos, coalesce(total_views, 0) AS total_views, coalesce(total_likes, 0) AS total_likes,
  coalesce(total_comments, 0) AS total_comments, total_likes / nullif(total_views, 0) * 100 AS engagement_rate_percent,
  CASE WHEN subscriber_count > 0 THEN coalesce(total_views, 0) / subscriber_count END AS views_per_subscriber,
  first_published, last_published, c.category_name AS main_category
FROM raw_channels r FULL JOIN t ON t.channel_id = r.channel_id
LEFT JOIN c ON c.channel_id = t.channel_id AND c.n = 1"""
