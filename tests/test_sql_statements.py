"""Channel, load and report jobs against their DuckDB SQL statements over the same tables."""

import pytest

from tests.oracle import assert_same_rows, duck
from vidmart.plans import channels as pc, ingest as pi, reports as pr

CASES = [
    (pr.approx_hot_channels, pr.APPROX_HOT_CHANNELS_SQL),
    (pr.approx_daily_channel_reach, pr.APPROX_DAILY_CHANNEL_REACH_SQL),
    (pi.duplicate_video_ids, pi.DUPLICATE_VIDEO_IDS_SQL),
    (pi.insert_new_videos, pi.INSERT_NEW_VIDEOS_SQL),
    (pc.upsert_channels, pc.UPSERT_CHANNELS_SQL),
    (pc.channel_growth, pc.CHANNEL_GROWTH_SQL),
    (pc.latest_channel_rows, pc.LATEST_CHANNEL_ROWS_SQL),
    (pc.raw_constraint_violations, pc.RAW_CONSTRAINT_VIOLATIONS_SQL),
    (pc.channel_summary, pc.CHANNEL_SUMMARY_SQL),
    (pc.stale_channel_prune, pc.STALE_CHANNEL_PRUNE_SQL),
    (pc.stale_channel_ids, pc.STALE_CHANNEL_IDS_SQL),
    (pc.channel_export, pc.CHANNEL_EXPORT_SQL),
    (pc.distinct_channel_ids, pc.DISTINCT_CHANNEL_IDS_SQL),
    (pc.channel_refresh_backlog, pc.CHANNEL_REFRESH_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)
