"""Data-quality checks. A check returns its violations; no rows means it passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per checked column with its null count (all columns in one scan)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (agg.unpivot([], columns, "column_name", "null_count")
               .select(F.lit(table_name).alias("table_name"), "column_name", "null_count"))


def check_not_null(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    return null_counts(df, table_name, columns).where(F.col("null_count") > 0)


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values occurring more than once, with their counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") > 1))


def check_views_non_negative(df: DataFrame) -> DataFrame:
    """Rows with a negative view count (null is not reported)."""
    return df.where(F.col("view_count") < 0).select("video_id", "view_count")


def check_engagement_range(channel_daily: DataFrame) -> DataFrame:
    """Mart rows whose engagement rate lies outside 0..100 (null passes)."""
    rate = F.col("engagement_rate_percentage")
    return channel_daily.where((rate < 0) | (rate > 100)).select(
        "channel_id", "title", "published_date", "engagement_rate_percentage")


CLEAN_NOT_NULL = ["video_id", "view_count", "like_count", "duration_seconds", "published_at"]
CHANNEL_DAILY_NOT_NULL = ["channel_id", "total_views"]
CATEGORY_DAILY_NOT_NULL = ["category_name", "video_count", "total_views"]


def model_tests(clean: DataFrame, channel_daily: DataFrame, category_daily: DataFrame) -> DataFrame:
    """The thirteen model assertions with their failing-row counts.

    Each model is scanned once: one aggregate per table computes all of its
    counts, and the results are stacked into one row per test.
    """
    rate = F.col("engagement_rate_percentage")
    clean_counts = clean.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_clean_{c}") for c in CLEAN_NOT_NULL],
        F.count_if(F.col("view_count") < 0).alias("view_count_non_negative"))
    dup = check_unique(clean, "video_id").agg(F.count(F.lit(1)).alias("unique_clean_video_id"))
    chan = channel_daily.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_channel_daily_{c}") for c in CHANNEL_DAILY_NOT_NULL],
        F.count_if((rate < 0) | (rate > 100)).alias("engagement_rate_valid"))
    cat = category_daily.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"not_null_category_daily_{c}") for c in CATEGORY_DAILY_NOT_NULL])
    # four single-row aggregates side by side
    wide = clean_counts.crossJoin(dup).crossJoin(chan).crossJoin(cat)
    names = wide.columns
    order = ([f"not_null_clean_{c}" for c in CLEAN_NOT_NULL] + ["unique_clean_video_id"]
             + [f"not_null_channel_daily_{c}" for c in CHANNEL_DAILY_NOT_NULL]
             + [f"not_null_category_daily_{c}" for c in CATEGORY_DAILY_NOT_NULL]
             + ["view_count_non_negative", "engagement_rate_valid"])
    assert sorted(order) == sorted(names)
    long = wide.select(*[F.col(c).cast("long").alias(c) for c in order]).unpivot(
        [], order, "test_name", "failures")
    return long.withColumn("passed", F.col("failures") == 0)
