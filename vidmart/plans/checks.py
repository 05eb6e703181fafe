"""Quality-check jobs over the built models and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidmart.operators import models as m
from vidmart.operators import quality as q
from vidmart.plans import models as pm
from vidmart.plans.models import CHANNEL_DAILY_SQL, CATEGORY_DAILY_SQL, CLEAN_ROWS_SQL, CLEAN_VIDEOS_SQL
from vidmart.session import checkpointed


# what the checks and the two marts read of a clean video
_CHECKED = ["video_id", "channel_id", "title", "published_at", "view_count", "like_count", "comment_count",
            "duration_seconds", "has_subtitles", "category_id"]


def _models(spark: SparkSession, data_dir: str):
    """The clean videos and both marts; stored videos are scanned and cleaned once."""
    clean = checkpointed(pm.clean(spark, data_dir).select(*_CHECKED))
    dim = m.category_dim(pm.categories(spark, data_dir))
    return clean, m.channel_daily(clean), m.category_daily(m.attach_category(clean, dim))


def not_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asserted-not-null model columns that hold nulls, with the null count."""
    clean, chan, cat = _models(spark, data_dir)
    return (q.check_not_null(clean, "clean_videos", q.CLEAN_NOT_NULL)
            .unionByName(q.check_not_null(chan, "channel_daily", q.CHANNEL_DAILY_NOT_NULL))
            .unionByName(q.check_not_null(cat, "category_daily", q.CATEGORY_DAILY_NOT_NULL)))


def negative_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_views_non_negative(pm.staged(spark, data_dir))


def engagement_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_engagement_range(m.channel_daily(pm.clean(spark, data_dir)))


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.model_tests(*_models(spark, data_dir))


NEGATIVE_VIEW_ROWS_SQL = "SELECT video_id, view_count FROM raw_videos WHERE view_count < 0"

ENGAGEMENT_OUT_OF_RANGE_SQL = f"""SELECT channel_id, title, published_date, engagement_rate_percentage
FROM (SELECT channel_id, title, published_at::DATE AS published_date,
        sum(like_count) / nullif(sum(view_count), 0) * 100 AS engagement_rate_percentage
      FROM ({CLEAN_ROWS_SQL}) GROUP BY 1, 2, 3)
WHERE engagement_rate_percentage < 0 OR engagement_rate_percentage > 100"""

_CLEAN_COUNTS = "".join(
    f"SELECT 'clean_videos' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM clean UNION ALL "
    for c in q.CLEAN_NOT_NULL)
_CHAN_COUNTS = "".join(
    f"SELECT 'channel_daily', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM chan UNION ALL "
    for c in q.CHANNEL_DAILY_NOT_NULL)
_CAT_COUNTS = " UNION ALL ".join(
    f"SELECT 'category_daily', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM cat"
    for c in q.CATEGORY_DAILY_NOT_NULL)

NOT_NULL_CHECKS_SQL = f"""WITH clean AS ({CLEAN_VIDEOS_SQL}), chan AS ({CHANNEL_DAILY_SQL}), cat AS ({CATEGORY_DAILY_SQL}),
counts AS ({_CLEAN_COUNTS}{_CHAN_COUNTS}{_CAT_COUNTS})
SELECT * FROM counts WHERE null_count > 0"""

MODEL_TESTS_SQL = f"""WITH clean AS ({CLEAN_VIDEOS_SQL}), chan AS ({CHANNEL_DAILY_SQL}), cat AS ({CATEGORY_DAILY_SQL}),
t AS (
  {" UNION ALL ".join(f"SELECT 'not_null_clean_{c}' AS test_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM clean" for c in q.CLEAN_NOT_NULL)}
  UNION ALL SELECT 'unique_clean_video_id', count(*) FROM (SELECT video_id FROM clean WHERE video_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  {"".join(f" UNION ALL SELECT 'not_null_channel_daily_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM chan" for c in q.CHANNEL_DAILY_NOT_NULL)}
  {"".join(f" UNION ALL SELECT 'not_null_category_daily_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM cat" for c in q.CATEGORY_DAILY_NOT_NULL)}
  UNION ALL SELECT 'view_count_non_negative', count(*) FILTER (WHERE view_count < 0) FROM clean
  UNION ALL SELECT 'engagement_rate_valid', count(*) FILTER (WHERE engagement_rate_percentage < 0 OR engagement_rate_percentage > 100) FROM chan
)
SELECT test_name, failures, failures = 0 AS passed FROM t"""

