"""Per-video ratios, subtitle flag, popularity tier and mart engagement rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Popularity tiers by like count: lower bound (inclusive) and tier, highest first.
POPULARITY_TIERS = [(1000, "viral"), (500, "popular"), (100, "good_start")]
DEFAULT_TIER = "normal"


def safe_ratio(num: Column, den: Column) -> Column:
    """Num / den when den > 0, otherwise 0.0 (the per-video convention)."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))



def engagement_rate(likes: Column, views: Column) -> Column:
    """Likes / views * 100, null when views is 0 (or either side is null)."""
    return F.try_divide(likes.cast("double"), views.cast("double")) * F.lit(100.0)


def subtitle_flag(has_caption: Column) -> Column:
    return F.when(has_caption, F.lit(1)).otherwise(F.lit(0))


def popularity_tier(likes: Column) -> Column:
    expr = None
    for bound, tier in POPULARITY_TIERS:
        expr = F.when(likes >= bound, F.lit(tier)) if expr is None else expr.when(likes >= bound, F.lit(tier))
    return expr.otherwise(F.lit(DEFAULT_TIER))
