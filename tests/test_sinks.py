"""Table upkeep: raw table creation with defaults, snapshots, append-only store, monthly layout."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vidmart.plans import models as pm
from vidmart.schemas import RAW_CHANNELS
from vidmart.session import new_run_dir
from vidmart.sinks.catalog import ensure_raw_tables
from vidmart.sinks.tables import SnapshotTable, write_monthly_partitions


def test_raw_tables_with_counter_defaults(spark):
    loc = new_run_dir(spark, "test_catalog")
    ensure_raw_tables(spark, "vidmart_test", loc)
    ensure_raw_tables(spark, "vidmart_test", loc)  # idempotent
    spark.sql("INSERT INTO vidmart_test.raw_channels (channel_id, channel_name, load_ts) "
              "VALUES ('UCx', 'x', TIMESTAMP_NTZ '2026-01-01 00:00:00')")
    row = spark.table("vidmart_test.raw_channels").first()
    assert (row.view_count, row.subscriber_count, row.video_count) == (0, 0, 0)
    spark.sql("INSERT INTO vidmart_test.raw_videos (load_ts, video_id, view_count) "
              "VALUES (TIMESTAMP_NTZ '2026-01-01 00:00:00', 'v1', 5)")
    v = spark.table("vidmart_test.raw_videos").first()
    assert (v.dislike_count, v.favorite_count, v.like_count) == (0, 0, None)


def test_snapshot_versions(spark):
    t = SnapshotTable(spark, new_run_dir(spark, "test_snap"), RAW_CHANNELS)
    assert t.read().count() == 0 and t.current_version() == 0
    row = ("UCa", "a", "", None, None, 0, 0, 0, dt.datetime(2026, 1, 1))  # a made-up channel
    t.publish(spark.createDataFrame([row], RAW_CHANNELS))
    t.publish(spark.createDataFrame([row, ("UCb",) + row[1:]], RAW_CHANNELS))
    fresh = SnapshotTable(spark, t.root, RAW_CHANNELS)
    assert fresh.current_version() == 2 and fresh.read().count() == 2


def test_monthly_files_hold_one_sorted_month(spark, sf01):
    path = new_run_dir(spark, "test_month_files")
    write_monthly_partitions(pm.clean(spark, sf01), path)
    files = glob.glob(os.path.join(path, "month_key=*", "*.parquet"))
    assert files
    for f in files:
        t = pq.read_table(f, columns=["published_at", "channel_id"]).to_pylist()
        keys = [(r["published_at"], r["channel_id"]) for r in t]
        assert keys == sorted(keys)
    back = spark.read.parquet(path)
    assert back.count() == pm.clean(spark, sf01).count()
    month = F.date_format("published_at", "yyyyMM").cast("int")
    assert back.where(F.col("month_key") != month).count() == 0
