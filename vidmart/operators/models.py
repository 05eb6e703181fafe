"""The analytics models: staging, clean videos, category dimension and the marts.

Each function is a pure DataFrame transformation; jobs in ``vidmart.plans``
decide where the results are written. The category dimension is one row per
entry of the fixed category list, so joins against it broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmart.functions import categories as cat
from vidmart.functions.durations import duration_seconds
from vidmart.functions.metrics import (
    engagement_rate, popularity_tier, safe_ratio, subtitle_flag,
)
from vidmart.functions.text import title_is_clean
from vidmart.functions.topics import with_topic_columns
from vidmart.schemas import RAW_VIDEO_COLUMNS

DEFAULT_AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0)

CLEAN_COLUMNS = [
    "video_id", "channel_id", "published_at", "title", "view_count", "like_count",
    "comment_count", "dislike_count", "favorite_count", "duration_seconds", "duration_original",
    "has_subtitles", "like_ratio", "dislike_ratio", "topic_domains", "category_id",
    "topic_categories_raw", "load_ts",
]


def ts_literal(value: dt.datetime | str):
    """A timestamp_ntz literal from a datetime or 'YYYY-MM-DD HH:MM:SS' text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def stage_videos(raw: DataFrame) -> DataFrame:
    """The fifteen stored columns as they are, published_at as timestamp_ntz."""
    return raw.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c == "published_at" else F.col(c)
                        for c in RAW_VIDEO_COLUMNS])


def clean_rules(staged: DataFrame) -> DataFrame:
    """Adds the trimmed title and the first broken clean rule (null when the row is clean)."""
    trimmed = F.trim(F.col("title"))
    reason = (F.when(F.col("video_id").isNull(), "null_video_id")
              .when(F.col("channel_id").isNull(), "null_channel_id")
              .when(F.col("published_at").isNull(), "null_published_at")
              .when(F.col("view_count").isNull() | (F.col("view_count") < 0), "bad_views")
              .when(trimmed.isNull() | (trimmed == ""), "empty_title")
              .when(~title_is_clean(trimmed), "bad_title_chars"))
    return staged.withColumn("clean_title", trimmed).withColumn("reject_reason", reason)



def filter_valid_videos(staged: DataFrame) -> DataFrame:
    """Rows with a video id, channel id and publish time and a view count of at least 0."""
    return staged.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull()
                        & F.col("published_at").isNotNull() & (F.col("view_count") >= 0))


def filter_title_charset(staged: DataFrame) -> DataFrame:
    """Rows whose space-trimmed title is non-empty and uses only the permitted characters."""
    return staged.where(title_is_clean(F.trim(F.col("title"))))


def clean_videos(staged: DataFrame, topic_source: str = "topic_categories") -> DataFrame:
    """Valid rows with a permitted title charset, parsed durations, ratios,
    subtitle flag and topic arrays. One row per clean stored video."""
    kept = filter_title_charset(filter_valid_videos(staged))
    enriched = with_topic_columns(kept, topic_source)
    return enriched.select(
        "video_id", "channel_id", "published_at",
        F.trim(F.col("title")).alias("title"),
        "view_count", "like_count", "comment_count", "dislike_count", "favorite_count",
        duration_seconds(F.col("duration_raw")).alias("duration_seconds"),
        F.col("duration_raw").alias("duration_original"),
        subtitle_flag(F.col("has_caption")).alias("has_subtitles"),
        safe_ratio(F.col("like_count"), F.col("view_count")).alias("like_ratio"),
        safe_ratio(F.col("dislike_count"), F.col("like_count")).alias("dislike_ratio"),
        "topic_domains", "category_id", "topic_categories_raw", "load_ts",
    )


def clean_video_rejects(staged: DataFrame) -> DataFrame:
    """Stored rows the clean model drops, each with the first rule it breaks."""
    return (clean_rules(staged).where(F.col("reject_reason").isNotNull())
            .select("video_id", "load_ts", F.col("reject_reason").alias("reason")))


def category_dim(category_list: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per category with text id, flags, group priority, short name,
    primary topic and update time."""
    cid, name, group = F.col("category_id"), F.col("category_name"), F.col("category_group")
    return category_list.select(
        cid.cast("string").alias("category_id"),
        name.alias("category_name"),
        group.alias("category_group"),
        cat.flag(F.col("is_active") == "TRUE").alias("is_active_flag"),
        F.col("priority").alias("display_priority"),
        cat.group_priority(group).alias("group_priority"),
        cat.flag(group.isin(cat.MAINSTREAM_GROUPS)).alias("is_mainstream_flag"),
        cat.flag(cid.isin(cat.TOP_CATEGORY_IDS)).alias("is_top_category_flag"),
        cat.short_name(cid, name).alias("short_name"),
        cat.primary_topic(name).alias("primary_topic"),
        cat.is_short_name(name).alias("is_short_name"),
        ts_literal(as_of).alias("updated_at"),
    )


def attach_category(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join on the text category id; unmatched or null ids get '' name and group.

    The dimension has one row per entry of the category list (tens of rows).
    No hint forces the broadcast: the optimizer broadcasts it because its
    measured size is below ``spark.sql.autoBroadcastJoinThreshold``, so the
    video side is not shuffled, and a dimension that ever outgrew the
    threshold would be joined by shuffle instead.
    """
    names = dim.select("category_id", "category_name", "category_group")
    joined = clean.join(names, "category_id", "left")
    return joined.select(
        *clean.columns,
        F.coalesce(F.col("category_name"), F.lit("")).alias("category_name"),
        F.coalesce(F.col("category_group"), F.lit("")).alias("category_group"),
    )


def _shared_measures():
    return [
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.sum("has_subtitles").cast("long").alias("videos_with_subtitles"),
    ]


def channel_daily(clean: DataFrame) -> DataFrame:
    """Per (channel_id, title, published_date) counts, totals, mean duration,
    subtitled videos and engagement rate. Partial aggregation before the shuffle
    keeps a channel with a large share of all videos from landing in one task."""
    daily = (clean.withColumn("published_date", F.to_date("published_at"))
             .groupBy("channel_id", "title", "published_date")
             .agg(F.count(F.lit(1)).alias("videos_count"), *_shared_measures()))
    return daily.withColumn("engagement_rate_percentage",
                            engagement_rate(F.col("total_likes"), F.col("total_views")))


def category_daily(with_category: DataFrame) -> DataFrame:
    """Per (category_name, category_group, published_date) over videos with a
    category id; names compare exactly, so ids sharing a name and group merge."""
    daily = (with_category.where(F.col("category_id").isNotNull())
             .withColumn("published_date", F.to_date("published_at"))
             .groupBy("category_name", "category_group", "published_date")
             .agg(F.count(F.lit(1)).alias("video_count"), *_shared_measures()))
    return daily.withColumn("engagement_rate_percent",
                            engagement_rate(F.col("total_likes"), F.col("total_views")))


def categories_by_views(category_daily_df: DataFrame) -> DataFrame:
    """Most viewed first; ties by category name, then day."""
    return category_daily_df.orderBy(F.desc("total_views"), F.asc("category_name"),
                                     F.asc("published_date"), F.asc("category_group"))


def recent_videos(clean: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """Published_at >= as_of - days (inclusive), with no upper bound."""
    bound = ts_literal(as_of) - F.make_dt_interval(F.lit(days))
    return clean.where(F.col("published_at") >= bound)


def viral_videos(with_category: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                 days: int = 2, min_likes: int = 1000) -> DataFrame:
    """Recent clean videos with at least ``min_likes`` likes at first load,
    with category and first-day measures."""
    recent = recent_videos(with_category, as_of, days).where(F.col("like_count") >= min_likes)
    return recent.select(
        "video_id", "channel_id", "title",
        F.to_date("published_at").alias("published_date"),
        "published_at", "category_id", "category_name",
        F.col("view_count").alias("views_day_1"),
        F.col("like_count").alias("likes_day_1"),
        F.col("comment_count").alias("comments_day_1"),
        F.col("dislike_count").alias("dislikes_day_1"),
        "duration_seconds", "has_subtitles", "topic_domains", "load_ts",
        F.col("like_ratio").alias("like_ratio_day_1"),
        F.col("dislike_ratio").alias("dislike_ratio_day_1"),
        popularity_tier(F.col("like_count")).alias("popularity_tier_day_1"),
    )
