"""Collapse mart rows that share a coarser key.

Columnar stores that merge rows in the background (replace-by-version,
sum-by-key) only ever show their effect eagerly here: ``latest_by_key`` keeps
one version per key, and the rollups add measures per key, weight means by
their counts and recompute ratios instead of adding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmart.functions.metrics import engagement_rate


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row greatest by ``order`` (compared left to right, nulls lowest).

    ``max_by`` over a struct is a partial aggregate: each task keeps one
    candidate per key before the shuffle, so a hot key costs one row per task.
    """
    values = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])


def sum_by_key(mart: DataFrame, keys: list[str], count_col: str, rate_col: str) -> DataFrame:
    """Collapse rows sharing ``keys``: sums added, the mean duration weighted by
    ``count_col`` and the engagement rate recomputed (totals are preserved)."""
    n = F.col(count_col)
    out = mart.groupBy(*keys).agg(
        F.sum(n).alias(count_col),
        F.sum("total_views").alias("total_views"),
        F.sum("total_likes").alias("total_likes"),
        F.sum("total_comments").alias("total_comments"),
        (F.sum(F.col("avg_duration_seconds") * n) / F.sum(n)).alias("avg_duration_seconds"),
        F.sum("videos_with_subtitles").alias("videos_with_subtitles"),
    )
    return out.withColumn(rate_col, engagement_rate(F.col("total_likes"), F.col("total_views")))


def channel_daily_rollup(channel_daily: DataFrame) -> DataFrame:
    """One row per (channel_id, published_date), titles merged."""
    return sum_by_key(channel_daily, ["channel_id", "published_date"], "videos_count", "engagement_rate_percentage")


def category_daily_rollup(category_daily: DataFrame) -> DataFrame:
    """One row per (category_name, published_date), groups merged."""
    return sum_by_key(category_daily, ["category_name", "published_date"], "video_count", "engagement_rate_percent")
