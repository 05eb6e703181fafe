"""Upkeep of the stored videos with what later lookups show.

Stored counters are frozen at the first load. The landed detail pages hold later
lookups of many videos: which ones are gone, which became popular after their load,
how likes grow, and values that the load itself had lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.plans.models import CLEAN_ROWS_SQL, DEFAULT_AS_OF, clean
from vidmart.schemas import RAW_VIDEO_COLUMNS, RAW_VIDEOS, SEARCH_ITEM, VIDEO_COUNTERS
from vidmart.session import new_run_dir, use_utc
from vidmart.sinks.tables import SnapshotTable
from vidmart.sources.pages import ITEM_TEXTS, detail_items, utc_timestamp
from vidmart.sources.tables import read_table, table_path


def video_snapshots(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """A snapshot table whose version 0 is the stored video table in ``data_dir``."""
    use_utc(spark)
    return SnapshotTable(spark, new_run_dir(spark, "raw_videos"), RAW_VIDEOS, base=table_path(data_dir, "raw_videos"))


# ---------------------------------------------------------------- videos that are gone


def vanished_videos(videos: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Stored videos that a lookup asked for in vain after they were last seen.

    A page without any item is a failed request and says nothing. Page bodies are
    reduced to ids before the shuffle; a video's list of misses is as long as its
    number of lookups at most.
    """
    items = F.from_json("body", ITEM_TEXTS)["items"]
    returned = F.transform("items", lambda i: F.get_json_object(i, "$.id"))
    lookups = (detail_pages.select("fetched_at", "requested_ids", items.alias("items")).where(F.size("items") > 0)
               .select("fetched_at", F.split("requested_ids", ",").alias("asked"), returned.alias("returned")))
    seen = F.transform("returned", lambda i: F.struct(i.alias("video_id"), F.lit(True).alias("found")))
    missed = F.transform(F.array_except("asked", "returned"), lambda i: F.struct(
        i.alias("video_id"), F.lit(False).alias("found")))
    per_video = lookups.select("fetched_at", F.inline(F.concat(seen, missed))).groupBy("video_id").agg(
        F.max(F.when(F.col("found"), F.col("fetched_at"))).alias("returned_at"),
        F.collect_set(F.when(~F.col("found"), F.col("fetched_at"))).alias("missed_at"))
    last_seen = F.greatest("load_ts", "returned_at")
    return (
        videos.select("video_id", "channel_id", "title", "load_ts").join(per_video.where(F.size("missed_at") > 0), "video_id")
        .withColumn("last_seen", last_seen)
        .withColumn("missing_since", F.array_min(F.filter("missed_at", lambda t: t > F.col("last_seen"))))
        .where(F.col("missing_since").isNotNull())
        .select("video_id", "channel_id", "title", "last_seen", "missing_since")
    )


@dataclass
class PurgeReport:
    version: int
    removed: str  # folder with the removed videos


def run_vanished_purge(table: SnapshotTable, detail_pages: DataFrame) -> PurgeReport:
    """Publish ``table`` without its vanished videos and write down which ones went."""
    removed = new_run_dir(table.spark, "vanished_videos")
    found = vanished_videos(table.read(), detail_pages)
    found.write.parquet(removed)
    gone = table.spark.read.schema(found.schema).parquet(removed)
    version = table.publish(table.read().join(gone.select("video_id"), "video_id", "left_anti"))
    return PurgeReport(version, removed)


def vanished_video_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored videos that the platform no longer returns, removed from the stored table."""
    report = run_vanished_purge(video_snapshots(spark, data_dir), read_table(spark, data_dir, "detail_pages"))
    return spark.read.parquet(report.removed)


# ---------------------------------------------------------------- videos that became popular later


def late_viral_videos(spark: SparkSession, data_dir: str, min_likes: int = 1000) -> DataFrame:
    """Clean videos that had fewer than ``min_likes`` likes when loaded and reached them by a later lookup."""
    videos = clean(spark, data_dir).where(F.col("like_count").isNull() | (F.col("like_count") < min_likes))
    items = detail_items(read_table(spark, data_dir, "detail_pages"), collect_bad=True)
    reached = items.where(F.col("like_count") >= min_likes).select(
        "video_id", "fetched_at", F.col("like_count").alias("likes"))
    first = F.min(F.struct("fetched_at", (-F.col("likes")).alias("below"))).alias("first")
    values = ["video_id", "channel_id", "title", "published_at", F.col("like_count").alias("likes_at_load")]
    micros = F.unix_micros(F.col("reached_at").cast("timestamp")) - F.unix_micros(F.col("published_at").cast("timestamp"))
    return (
        videos.select(*values, "load_ts").join(reached, "video_id").where("fetched_at > load_ts")
        .groupBy("video_id", "channel_id", "title", "published_at", "likes_at_load").agg(first)
        .select("video_id", "channel_id", "title", "published_at", "likes_at_load",
                F.col("first.fetched_at").alias("reached_at"), (-F.col("first.below")).alias("likes_reached"))
        .withColumn("hours_to_viral", micros / F.lit(3_600_000_000.0))
    )


# ---------------------------------------------------------------- likes since the first load

#: Steps of the growth curve for each doubling of the time since the load.
CURVE_STEPS = 4


def _curve_step(since: Column, until: Column) -> Column:
    hours = (F.unix_micros(until.cast("timestamp")) - F.unix_micros(since.cast("timestamp"))) / 3_600_000_000
    return F.floor(CURVE_STEPS * F.log2(1 + hours))


def forecast_likes(videos: DataFrame, detail_pages: DataFrame, as_of: Column) -> DataFrame:
    """``videos`` with ``forecast_likes``, their likes at ``as_of`` as far as other videos' growth tells.

    The growth curve is the median growth of likes by time since the load, in steps
    that widen with time. The videos are split into halves by a hash of the id, and each
    half is forecast from the curve of the other, so a video's own lookups never count.
    A time without lookups takes the last step before it; without any, likes stay as they are.
    """
    half = F.pmod(F.xxhash64("video_id"), F.lit(2)).alias("half")
    later = detail_items(detail_pages, collect_bad=True).where((F.col("like_count") >= 0) & (F.col("fetched_at") < as_of))
    seen = videos.select("video_id", "load_ts", F.col("like_count").alias("at_load")).join(
        later.select("video_id", "fetched_at", "like_count").distinct(), "video_id").where("fetched_at > load_ts")
    growth = F.log((1 + F.col("like_count")) / (1 + F.col("at_load")))
    steps = seen.groupBy(half, _curve_step(F.col("load_ts"), F.col("fetched_at")).alias("step")).agg(
        F.percentile_approx(growth, 0.5).alias("growth"))
    # two rows, each with a few steps for every doubling of the time
    curves = steps.groupBy((1 - F.col("half")).alias("half")).agg(
        F.sort_array(F.collect_list(F.struct("step", "growth"))).alias("curve"))
    own = _curve_step(F.col("load_ts"), as_of)
    reached = F.filter("curve", lambda s: s["step"] <= own)
    expected = F.coalesce(F.try_element_at(reached, F.lit(-1))["growth"], F.lit(0.0))
    return videos.withColumn("half", half).join(F.broadcast(curves), "half", "left").withColumn(
        "forecast_likes", F.greatest(F.lit(0.0), (1 + F.col("like_count")) * F.exp(expected) - 1)).drop("half", "curve")


def like_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean videos loaded before ``as_of`` with their likes at the load and a forecast of those at ``as_of``."""
    now = F.lit(str(as_of)).cast("timestamp_ntz")
    videos = clean(spark, data_dir).where((F.col("like_count") >= 0) & (F.col("load_ts") < now))
    found = forecast_likes(videos.select("video_id", "load_ts", "like_count"), read_table(spark, data_dir, "detail_pages"), now)
    return found.select("video_id", F.col("like_count").alias("likes_at_load"), "forecast_likes")


# ---------------------------------------------------------------- values that the load lost

DETAIL_VALUES = [*VIDEO_COUNTERS, "duration_raw", "has_caption", "topic_categories", "category_id"]


def _filled(text: Column) -> Column:
    """A text, or null if it is blank."""
    return F.when(F.trim(text) != "", text)


def first_details(detail_pages: DataFrame) -> DataFrame:
    """Per video id the first usable value of each detail, as the load stores it."""
    items = detail_items(detail_pages, collect_bad=True).select(
        "video_id", "fetched_at", "run_id", "batch_no", "item_pos", *VIDEO_COUNTERS,
        _filled(F.col("duration")).alias("duration_raw"),
        (F.lower(_filled(F.col("caption"))) == "true").alias("has_caption"),
        F.to_json("topic_categories").alias("topic_categories"), _filled(F.col("category_id")).alias("category_id"))
    return items.groupBy("video_id").agg(*(
        F.min(F.when(F.col(c).isNotNull(), F.struct("fetched_at", "run_id", "batch_no", "item_pos", c)))[c].alias(f"d_{c}")
        for c in DETAIL_VALUES))


def repaired_videos(videos: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """``videos`` with lost values restored from each row's own search item and from landed details.

    Lost are nulls, blank channel ids, and all details of a row that was stored
    without any. Only rows that lack details are joined with them; all others stay
    where they are.
    """
    def is_or_null(c: str, value) -> Column:
        return F.coalesce(F.col(c) == value, F.lit(True))

    empty = F.col("category_id").isNull()
    for c, value in [*((c, 0) for c in VIDEO_COUNTERS), ("duration_raw", "PT0S"), ("has_caption", False),
                     ("topic_categories", "[]")]:
        empty = empty & is_or_null(c, value)
    lacking = empty
    for c in DETAIL_VALUES:
        lacking = lacking | F.col(c).isNull()
    own = F.from_json("raw_payload", SEARCH_ITEM)["snippet"]
    restored = {"channel_id": F.coalesce(_filled(F.col("channel_id")), _filled(own["channelId"]), F.col("channel_id")),
                "published_at": F.coalesce(F.col("published_at"), utc_timestamp(own["publishedAt"])),
                "title": F.coalesce(F.col("title"), _filled(own["title"]))}
    rows = videos.select(*(restored.get(c, F.col(c)).alias(c) for c in RAW_VIDEO_COLUMNS))
    details = first_details(detail_pages)
    joined = rows.where(lacking).withColumn("_empty", empty).join(details, "video_id", "left")
    return rows.where(~lacking).unionByName(joined.select(*(
        F.when(F.col("_empty") | F.col(c).isNull(), F.coalesce(f"d_{c}", c)).otherwise(F.col(c)).alias(c)
        if c in DETAIL_VALUES else F.col(c) for c in RAW_VIDEO_COLUMNS)))


def stored_video_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored videos with lost values restored, published as a new snapshot."""
    table = video_snapshots(spark, data_dir)
    table.publish(repaired_videos(table.read(), read_table(spark, data_dir, "detail_pages")))
    return table.read()


# ---------------------------------------------------------------- the results in DuckDB SQL

_ITEMS = """SELECT fetched_at, requested_ids, unnest(json_extract(body, '$.items[*]')) AS item
FROM detail_pages WHERE body IS NOT NULL"""

VANISHED_VIDEOS_SQL = f"""WITH i AS ({_ITEMS}),
returned AS (SELECT DISTINCT fetched_at, requested_ids, json_extract_string(item, '$.id') AS video_id FROM i),
asked AS (SELECT fetched_at, requested_ids, unnest(string_split(requested_ids, ',')) AS video_id
          FROM (SELECT DISTINCT fetched_at, requested_ids FROM i)),
missed AS (SELECT a.fetched_at, a.video_id FROM asked a ANTI JOIN returned r USING (fetched_at, requested_ids, video_id)),
seen AS (SELECT v.video_id, greatest(any_value(v.load_ts), max(r.fetched_at)) AS last_seen
         FROM raw_videos v LEFT JOIN returned r ON r.video_id = v.video_id GROUP BY 1)
SELECT v.video_id, v.channel_id, v.title, s.last_seen, min(m.fetched_at) AS missing_since
FROM raw_videos v JOIN seen s ON s.video_id = v.video_id
JOIN missed m ON m.video_id = v.video_id AND m.fetched_at > s.last_seen GROUP BY ALL"""

LATE_VIRAL_VIDEOS_SQL = f"""WITH i AS (
  SELECT fetched_at, json_extract_string(item, '$.id') AS video_id,
         try_cast(json_extract_string(item, '$.statistics.likeCount') AS BIGINT) AS likes FROM ({_ITEMS})),
r AS (SELECT v.video_id, channel_id, title, published_at, like_count AS likes_at_load, fetched_at, likes
      FROM ({CLEAN_ROWS_SQL}) v JOIN i ON i.video_id = v.video_id AND fetched_at > load_ts AND likes >= 1000
      WHERE like_count IS NULL OR like_count < 1000),
f AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, likes DESC) AS n FROM r)
SELECT video_id, channel_id, title, published_at, likes_at_load, fetched_at AS reached_at, likes AS likes_reached,
  (epoch_us(fetched_at) - epoch_us(published_at)) / 3600000000.0 AS hours_to_viral FROM f WHERE n = 1"""
