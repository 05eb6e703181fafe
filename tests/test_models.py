"""Model jobs against their DuckDB SQL statements, run over the same tables."""

import pytest

from tests.oracle import assert_same_rows, duck
from vidmart.plans import models as pm

CASES = [
    ("staged_videos", pm.STAGED_VIDEOS_SQL),
    ("clean_videos", pm.CLEAN_VIDEOS_SQL),
    ("category_dim", pm.CATEGORY_DIM_SQL),
    ("videos_with_category", pm.VIDEOS_WITH_CATEGORY_SQL),
    ("channel_daily", pm.CHANNEL_DAILY_SQL),
    ("category_daily", pm.CATEGORY_DAILY_SQL),
    ("viral_videos", pm.VIRAL_VIDEOS_SQL),
    ("channel_daily_rollup", pm.CHANNEL_DAILY_ROLLUP_SQL),
    ("category_daily_rollup", pm.CATEGORY_DAILY_ROLLUP_SQL),
    ("video_durations", pm.VIDEO_DURATIONS_SQL),
    ("duration_formats", pm.DURATION_FORMATS_SQL),
    ("video_popularity_tiers", pm.VIDEO_POPULARITY_TIERS_SQL),
    ("video_topic_domains", pm.VIDEO_TOPIC_DOMAINS_SQL),
    ("clean_video_rejects", pm.CLEAN_VIDEO_REJECTS_SQL),
    ("clean_videos_monthly", pm.CLEAN_VIDEOS_MONTHLY_SQL),
    ("recent_videos", pm.RECENT_VIDEOS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(pm, name)(spark, sf01), duck(sf01), sql)


def test_category_daily_order(spark, sf01):
    assert_same_rows(pm.category_daily(spark, sf01), duck(sf01), pm.CATEGORY_DAILY_SQL, ordered=True)
