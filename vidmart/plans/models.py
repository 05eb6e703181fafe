"""Model jobs: staging, clean videos, category dimension, marts and their variants.

Each job reads the stored tables from ``data_dir`` and returns a DataFrame.
The ``*_SQL`` constants restate each result in DuckDB SQL over the same
tables (registered as views under their table names); tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.functions.durations import duration_seconds, with_all_formats
from vidmart.functions.metrics import popularity_tier
from vidmart.functions.topics import with_topic_columns
from vidmart.operators import models as m
from vidmart.operators.rollups import category_daily_rollup as _category_rollup
from vidmart.operators.rollups import channel_daily_rollup as _channel_rollup
from vidmart.plans.sql import CLEAN_WHERE, FIRST_SEEN, HOSTS, TOPIC_RAW
from vidmart.schemas import CATEGORY_LIST
from vidmart.session import new_run_dir, use_utc
from vidmart.sinks.tables import (
    MONTH_KEY, read_monthly_partitions, write_monthly_partitions,
)
from vidmart.sources.tables import conform, read_table

DEFAULT_AS_OF = m.DEFAULT_AS_OF

# ---------------------------------------------------------------- the results in DuckDB SQL

# Clean videos but for their parsed durations.
CLEAN_ROWS_SQL = f"""
WITH kept AS (
  SELECT *, {TOPIC_RAW} AS topic_categories_raw
  FROM raw_videos WHERE {CLEAN_WHERE}
), hosted AS (
  SELECT *, {HOSTS} AS h FROM kept
)
SELECT video_id, channel_id, published_at, trim(title, ' ') AS title, view_count, like_count,
       comment_count, dislike_count, favorite_count,
       duration_raw AS duration_original,
       CASE WHEN has_caption THEN 1 ELSE 0 END AS has_subtitles,
       CASE WHEN view_count > 0 THEN like_count / view_count ELSE 0.0 END AS like_ratio,
       CASE WHEN like_count > 0 THEN dislike_count / like_count ELSE 0.0 END AS dislike_ratio,
       {FIRST_SEEN} AS topic_domains,
       category_id, topic_categories_raw, load_ts
FROM hosted"""

CLEAN_VIDEOS_SQL = f"""
SELECT video_id, channel_id, published_at, title, view_count, like_count, comment_count, dislike_count, favorite_count,
       duration_seconds(duration_original) AS duration_seconds, duration_original, has_subtitles, like_ratio,
       dislike_ratio, topic_domains, category_id, topic_categories_raw, load_ts
FROM ({CLEAN_ROWS_SQL})"""

CATEGORY_DIM_SQL = """
SELECT category_id::VARCHAR AS category_id, category_name, category_group,
       CASE WHEN is_active = 'TRUE' THEN 1 ELSE 0 END AS is_active_flag,
       priority AS display_priority,
       CASE category_group WHEN 'Entertainment' THEN 1 WHEN 'Sports & Gaming' THEN 2
            WHEN 'Education & News' THEN 3 WHEN 'Lifestyle' THEN 4 WHEN 'Content Creation' THEN 5
            ELSE 6 END AS group_priority,
       CASE WHEN category_group IN ('Entertainment', 'Sports & Gaming') THEN 1 ELSE 0 END AS is_mainstream_flag,
       CASE WHEN category_id IN (10, 17, 20, 23, 24) THEN 1 ELSE 0 END AS is_top_category_flag,
       CASE category_id WHEN 10 THEN 'Music' WHEN 20 THEN 'Gaming' WHEN 17 THEN 'Sports'
            WHEN 23 THEN 'Comedy' WHEN 24 THEN 'Entertainment' ELSE category_name END AS short_name,
       split_part(category_name, '/', 1) AS primary_topic,
       CASE WHEN octet_length(encode(category_name)) < 20 THEN 1 ELSE 0 END AS is_short_name,
       TIMESTAMP '2026-06-01 00:00:00' AS updated_at
FROM category_list"""

WITH_CATEGORY = f"""
SELECT clean.*, coalesce(dim.category_name, '') AS category_name,
       coalesce(dim.category_group, '') AS category_group
FROM clean LEFT JOIN ({CATEGORY_DIM_SQL}) dim ON clean.category_id = dim.category_id"""

ROWS_WITH_CATEGORY_SQL = f"WITH clean AS ({CLEAN_ROWS_SQL}) {WITH_CATEGORY}"

VIDEOS_WITH_CATEGORY_SQL = f"WITH clean AS ({CLEAN_VIDEOS_SQL}) {WITH_CATEGORY}"

SHARED_MEASURES_SQL = """sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments, avg(duration_seconds) AS avg_duration_seconds,
       sum(has_subtitles)::BIGINT AS videos_with_subtitles"""

CHANNEL_DAILY_SQL = f"""
WITH clean AS ({CLEAN_VIDEOS_SQL})
SELECT channel_id, title, published_at::DATE AS published_date, count(*) AS videos_count,
       {SHARED_MEASURES_SQL},
       CASE WHEN sum(view_count) = 0 THEN NULL ELSE sum(like_count) / sum(view_count) * 100 END
         AS engagement_rate_percentage
FROM clean GROUP BY channel_id, title, published_at::DATE"""

CATEGORY_DAILY_SQL = f"""
WITH v AS ({VIDEOS_WITH_CATEGORY_SQL})
SELECT category_name, category_group, published_at::DATE AS published_date, count(*) AS video_count,
       {SHARED_MEASURES_SQL},
       CASE WHEN sum(view_count) = 0 THEN NULL ELSE sum(like_count) / sum(view_count) * 100 END
         AS engagement_rate_percent
FROM v WHERE category_id IS NOT NULL
GROUP BY category_name, category_group, published_at::DATE
ORDER BY total_views DESC, category_name, published_date"""


STAGED_VIDEOS_SQL = """SELECT load_ts, video_id, channel_id, published_at, title, view_count, like_count,
  raw_payload, comment_count, dislike_count, favorite_count, duration_raw, has_caption,
  topic_categories, category_id FROM raw_videos"""

CLEAN_VIDEOS_MONTHLY_SQL = f"""SELECT *, (year(published_at) * 100 + month(published_at))::INTEGER AS month_key
FROM ({CLEAN_VIDEOS_SQL})"""

RECENT_VIDEOS_SQL = f"""SELECT * FROM ({CLEAN_VIDEOS_SQL})
WHERE published_at >= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 2 DAY"""

CLEAN_VIDEO_REJECTS_SQL = f"""SELECT video_id, load_ts,
  CASE WHEN video_id IS NULL THEN 'null_video_id'
       WHEN channel_id IS NULL THEN 'null_channel_id'
       WHEN published_at IS NULL THEN 'null_published_at'
       WHEN view_count IS NULL OR view_count < 0 THEN 'bad_views'
       WHEN title IS NULL OR trim(title, ' ') = '' THEN 'empty_title'
       ELSE 'bad_title_chars' END AS reason
FROM raw_videos WHERE NOT coalesce(({CLEAN_WHERE}), false)"""

VIRAL_VIDEOS_SQL = f"""SELECT video_id, channel_id, title, published_at::DATE AS published_date, published_at,
  category_id, category_name, view_count AS views_day_1, like_count AS likes_day_1,
  comment_count AS comments_day_1, dislike_count AS dislikes_day_1, duration_seconds, has_subtitles,
  topic_domains, load_ts, like_ratio AS like_ratio_day_1, dislike_ratio AS dislike_ratio_day_1,
  CASE WHEN like_count >= 1000 THEN 'viral' WHEN like_count >= 500 THEN 'popular'
       WHEN like_count >= 100 THEN 'good_start' ELSE 'normal' END AS popularity_tier_day_1
FROM ({VIDEOS_WITH_CATEGORY_SQL})
WHERE published_at >= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 2 DAY AND like_count >= 1000"""

ROLLUP_MEASURES = """sum({n})::BIGINT AS {n}, sum(total_views)::BIGINT AS total_views,
  sum(total_likes)::BIGINT AS total_likes, sum(total_comments)::BIGINT AS total_comments,
  sum(avg_duration_seconds * {n}) / sum({n}) AS avg_duration_seconds,
  sum(videos_with_subtitles)::BIGINT AS videos_with_subtitles,
  CASE WHEN sum(total_views) = 0 THEN NULL ELSE sum(total_likes) / sum(total_views) * 100 END AS {rate}"""

CHANNEL_DAILY_ROLLUP_SQL = f"""SELECT channel_id, published_date,
  {ROLLUP_MEASURES.format(n="videos_count", rate="engagement_rate_percentage")}
FROM ({CHANNEL_DAILY_SQL}) GROUP BY channel_id, published_date"""

CATEGORY_DAILY_ROLLUP_SQL = f"""SELECT category_name, published_date,
  {ROLLUP_MEASURES.format(n="video_count", rate="engagement_rate_percent")}
FROM ({CATEGORY_DAILY_SQL}) GROUP BY category_name, published_date"""

VIDEO_DURATIONS_SQL = """SELECT video_id, duration_raw, duration_seconds(duration_raw) AS duration_seconds FROM raw_videos"""

DURATION_FORMATS_SQL = """SELECT video_id, s AS duration_seconds,
  round_even(s / 60 * 100, 0) / 100 AS minutes,
  round_even(s / 3600 * 100, 0) / 100 AS hours,
  round_even(s / 3600 * 10, 0) / 10 AS hours_minutes,
  CASE WHEN s >= 3600 THEN format('{:d}:{:02d}:{:02d}', s // 3600, (s % 3600) // 60, s % 60)
       ELSE format('{:d}:{:02d}', s // 60, s % 60) END AS human,
  CASE WHEN s >= 3600 THEN format('{:d}h {:d}m', s // 3600, (s % 3600) // 60)
       WHEN s >= 60 THEN format('{:d}m {:d}s', s // 60, s % 60)
       ELSE format('{:d}s', s) END AS human_short,
  CASE WHEN s < 60 THEN 'Shorts (<1 мин)' WHEN s < 300 THEN 'Clips (1-5 мин)'
       WHEN s < 600 THEN 'Standarts (5-10 мин)' WHEN s < 1800 THEN 'Longs (10-30 мин)' END AS duration_category
FROM (SELECT video_id, duration_seconds(duration_raw) AS s FROM raw_videos)"""

VIDEO_POPULARITY_TIERS_SQL = f"""SELECT video_id, like_count,
  CASE WHEN like_count >= 1000 THEN 'viral' WHEN like_count >= 500 THEN 'popular'
       WHEN like_count >= 100 THEN 'good_start' ELSE 'normal' END AS popularity_tier
FROM ({CLEAN_ROWS_SQL})"""

VIDEO_TOPIC_DOMAINS_SQL = f"""WITH r AS (SELECT video_id, {TOPIC_RAW} AS topic_categories_raw FROM raw_videos),
h AS (SELECT *, {HOSTS} AS h FROM r)
SELECT video_id, topic_categories_raw, {FIRST_SEEN} AS topic_domains FROM h"""


# ---------------------------------------------------------------- inputs


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return m.stage_videos(read_table(spark, data_dir, "raw_videos"))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category list with its declared types."""
    return conform(read_table(spark, data_dir, "category_list"), CATEGORY_LIST)


def clean(spark: SparkSession, data_dir: str, topic_source: str = "topic_categories") -> DataFrame:
    return m.clean_videos(staged(spark, data_dir), topic_source)


def with_category(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return m.attach_category(clean(spark, data_dir), m.category_dim(categories(spark, data_dir), as_of))


# ---------------------------------------------------------------- model jobs


def staged_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging model: all stored rows, published_at as timestamp_ntz."""
    return staged(spark, data_dir)


def clean_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean model, written partitioned by publish month and read back."""
    path = new_run_dir(spark, "clean_videos")
    write_monthly_partitions(clean(spark, data_dir), path)
    return read_monthly_partitions(spark, path, clean(spark, data_dir).schema).drop(MONTH_KEY)


def clean_videos_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean videos written one folder per month_key, sorted by (published_at, channel_id)."""
    path = new_run_dir(spark, "clean_videos_monthly")
    write_monthly_partitions(clean(spark, data_dir), path)
    return read_monthly_partitions(spark, path, clean(spark, data_dir).schema)


def recent_videos(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """Clean videos of the last ``days`` days before ``as_of`` (no upper bound), read from
    the monthly table so that only the months that can hold the window are scanned."""
    path = new_run_dir(spark, "recent_videos_monthly")
    recent = clean(spark, data_dir).where(F.col("published_at") >= F.lit(window_start(as_of, days)))
    write_monthly_partitions(recent, path)
    return recent_from_monthly(spark, path, clean(spark, data_dir).schema, as_of, days)


def window_start(as_of, days: int) -> dt.datetime:
    return (dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of) - dt.timedelta(days=days)


def recent_from_monthly(spark: SparkSession, path: str, schema, as_of=DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    bound = window_start(as_of, days)
    table = read_monthly_partitions(spark, path, schema)
    pruned = table.where(F.col(MONTH_KEY) >= bound.year * 100 + bound.month)
    return m.recent_videos(pruned, as_of, days).drop(MONTH_KEY)


def clean_video_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows the clean model drops with the first broken rule, written to a
    quarantine table and read back."""
    path = new_run_dir(spark, "clean_video_rejects")
    m.clean_video_rejects(staged(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_dim(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return m.category_dim(categories(spark, data_dir), as_of)


def videos_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_category(spark, data_dir)


def channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.channel_daily(clean(spark, data_dir))


def category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily category mart, most viewed first."""
    return m.categories_by_views(m.category_daily(with_category(spark, data_dir)))


def viral_videos(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 2,
                 min_likes: int = 1000) -> DataFrame:
    return m.viral_videos(with_category(spark, data_dir, as_of), as_of, days, min_likes)


def channel_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _channel_rollup(m.channel_daily(clean(spark, data_dir)))


def category_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _category_rollup(m.category_daily(with_category(spark, data_dir)))


# ---------------------------------------------------------------- per-video columns


def video_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    v = staged(spark, data_dir)
    return v.select("video_id", "duration_raw", duration_seconds(F.col("duration_raw")).alias("duration_seconds"))


def duration_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_all_formats(video_durations(spark, data_dir).drop("duration_raw"))


def video_popularity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean(spark, data_dir)
    return c.select("video_id", "like_count", popularity_tier(F.col("like_count")).alias("popularity_tier"))


def video_topic_domains(spark: SparkSession, data_dir: str, topic_source: str = "topic_categories") -> DataFrame:
    v = with_topic_columns(staged(spark, data_dir), topic_source)
    return v.select("video_id", "topic_categories_raw", "topic_domains")
