"""Daily channel and category marts maintained incrementally from appended videos.

Stored videos are read as a stream of appended files. Each micro-batch is
cleaned, summed per mart key and written as one part; no state is kept between
batches. Counts and sums add up, so the mart is the sum of all parts, with the
mean and the engagement rate computed from the totals.

A manifest lists each part with the epochs it covers, once its write committed.
A replayed epoch that is already listed adds nothing. ``compact_changes`` adds
the parts up into one that covers all their epochs, and readers then take it in
their place, so reading cost stays bounded as epochs accumulate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.functions.metrics import engagement_rate
from vidmart.operators import models as m
from vidmart.schemas import RAW_VIDEOS
from vidmart.sinks.tables import read_manifest

CHANNEL_KEYS = ["channel_id", "title", "published_date"]
CATEGORY_KEYS = ["category_name", "category_group", "published_date"]
SUMS = ["videos", "total_views", "total_likes", "total_comments", "sum_duration_seconds", "videos_with_subtitles"]

_MANIFEST = "checkpoint string, first long, last long, path string"


def partial_sums(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and sums per mart key; they can be added to those of other videos."""
    return clean.withColumn("published_date", F.to_date("published_at")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.sum("duration_seconds").alias("sum_duration_seconds"),
        F.sum("has_subtitles").alias("videos_with_subtitles"))


def _parts(spark: SparkSession, changes: str) -> list:
    """Manifest rows that cover every listed epoch once, the widest part first."""
    kept = []
    for part in sorted(read_manifest(spark, f"{changes}/_manifest", _MANIFEST), key=lambda p: (p["first"], -p["last"])):
        if not kept or part["first"] > kept[-1]["last"]:
            kept.append(part)
    return kept


def _publish(sums: DataFrame, changes: str, checkpoint: str, first: int, last: int) -> None:
    """Write ``sums`` to a new folder and list it as the part of these epochs."""
    path = f"{changes}/part-{last:08d}-{uuid.uuid4().hex[:8]}"
    sums.write.parquet(path)
    entry = sums.sparkSession.createDataFrame([(checkpoint, first, last, path)], _MANIFEST)
    entry.coalesce(1).write.mode("append").json(f"{changes}/_manifest")


def _run(videos: DataFrame, summed, changes: str, checkpoint: str) -> None:
    """Sum up all landed files that ``checkpoint`` has not seen, then stop.

    Epoch numbers restart with a new checkpoint, so parts written from another
    one are refused: their videos would count twice.
    """
    spark = videos.sparkSession
    parts = _parts(spark, changes)
    if parts and parts[0]["checkpoint"] != checkpoint:
        raise ValueError(f"{changes} is maintained from checkpoint {parts[0]['checkpoint']}, not {checkpoint}")
    done = max((p["last"] for p in parts), default=-1)

    def add_part(batch: DataFrame, epoch: int) -> None:
        if epoch > done:
            _publish(summed(m.clean_videos(m.stage_videos(batch))), changes, checkpoint, epoch, epoch)

    (videos.writeStream.foreachBatch(add_part).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def video_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    limit = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    return spark.readStream.schema(RAW_VIDEOS).options(**limit).parquet(landing)


def run_channel_daily_stream(spark: SparkSession, landing: str, changes: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    _run(video_stream(spark, landing, max_files_per_trigger), lambda clean: partial_sums(clean, CHANNEL_KEYS),
         changes, checkpoint)


def run_category_daily_stream(spark: SparkSession, landing: str, category_dim: DataFrame, changes: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    def summed(clean: DataFrame) -> DataFrame:
        return partial_sums(m.attach_category(clean.where(F.col("category_id").isNotNull()), category_dim),
                            CATEGORY_KEYS)

    _run(video_stream(spark, landing, max_files_per_trigger), summed, changes, checkpoint)


def _totals(spark: SparkSession, parts: list, keys: list[str]) -> DataFrame:
    types = {"published_date": "date"}
    schema = ", ".join([f"{k} {types.get(k, 'string')}" for k in keys] + [f"{c} long" for c in SUMS])
    found = (spark.read.schema(schema).parquet(*[p["path"] for p in parts]) if parts
             else spark.createDataFrame([], schema))
    return found.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SUMS])


def compact_changes(spark: SparkSession, changes: str, keys: list[str]) -> int:
    """Add all parts up into one; returns the last epoch it covers (-1: there are none).

    Readers see either the single parts or the new one, never both.
    """
    parts = _parts(spark, changes)
    if len(parts) > 1:
        _publish(_totals(spark, parts, keys), changes, parts[0]["checkpoint"], parts[0]["first"], parts[-1]["last"])
    return parts[-1]["last"] if parts else -1


def _read_mart(spark: SparkSession, changes: str, keys: list[str], count_col: str, rate_col: str) -> DataFrame:
    return _totals(spark, _parts(spark, changes), keys).select(
        *keys, F.col("videos").alias(count_col), "total_views", "total_likes", "total_comments",
        (F.col("sum_duration_seconds") / F.col("videos")).alias("avg_duration_seconds"),
        "videos_with_subtitles",
        engagement_rate(F.col("total_likes"), F.col("total_views")).alias(rate_col))


def read_channel_daily(spark: SparkSession, changes: str) -> DataFrame:
    return _read_mart(spark, changes, CHANNEL_KEYS, "videos_count", "engagement_rate_percentage")


def read_category_daily(spark: SparkSession, changes: str) -> DataFrame:
    return _read_mart(spark, changes, CATEGORY_KEYS, "video_count", "engagement_rate_percent")
