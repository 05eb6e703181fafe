"""Video ingest jobs: flatten landed pages, enrich, cap, batch and load.

Each job takes (spark, data_dir). Loads never touch the stored table in
``data_dir``: it serves as the base of an append-only store whose new parts
are written under the shared work folder, and the job returns the table after
the load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidmart.operators import ingest as ing
from vidmart.operators.loads import LOAD_ORDER, LoadReport, insert_if_new
from vidmart.operators.models import DEFAULT_AS_OF, ts_literal
from vidmart.operators.ranking import global_rank
from vidmart.schemas import LOAD_REJECTS, RAW_VIDEOS
from vidmart.session import checkpointed, new_run_dir, use_utc
from vidmart.sinks.tables import AppendOnlyStore
from vidmart.sources.pages import (
    detail_items, hits_of_pages, read_search_hits, read_video_details, search_page_bodies,
)
from vidmart.sources.tables import read_table, table_path

FIRST_SCHEDULED_DAY = "2025-12-01 00:00:00"


def _pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def video_store(spark: SparkSession, data_dir: str) -> AppendOnlyStore:
    """An append-only store whose base is the stored video table in ``data_dir``."""
    return AppendOnlyStore(spark, new_run_dir(spark, "raw_videos"), RAW_VIDEOS,
                           base=table_path(data_dir, "raw_videos"))


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_search_hits(_pages(spark, data_dir, "search_pages"))


def video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_video_details(_pages(spark, data_dir, "detail_pages"))


def enrich_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.enrich_hits(search_hits(spark, data_dir), _pages(spark, data_dir, "detail_pages"))


def capped_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.cap_search_pages(ing.landed_page_sizes(_pages(spark, data_dir, "search_pages")))


def hits_published_since(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ing.hits_published_since(search_hits(spark, data_dir), as_of)


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.keyword_hits(search_hits(spark, data_dir))


def newest_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hits numbered newest first (nulls last), ties by video id, then hit position."""
    hits = search_hits(spark, data_dir).select("run_id", "page_no", "item_pos", "video_id", "published_at", "title")
    ranked = global_rank(hits, ing.newest_first_order())
    return ranked.select("rank", "run_id", "page_no", "item_pos", "video_id", "published_at", "title")


def detail_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's taken hits cut into detail lookups of 50 ids, in hit order."""
    hits = ing.taken_hits(_pages(spark, data_dir, "search_pages"))
    batched = ing.batch_ids(hits, "run_id", ["page_no", "item_pos"], "video_id")
    return batched.select("run_id", F.col("seq").cast("int").alias("seq"), "video_id", "batch_no", "requested_ids")


def run_daily_video_load(search_pages: DataFrame, detail_pages: DataFrame, store: AppendOnlyStore,
                         load_id: str | None = None, rejects: str | None = None) -> LoadReport:
    """The daily load: capped pages -> hits -> details -> insert-if-new into ``store``.

    A counter that is no integer fails the load. With a ``rejects`` folder, each such
    counter of a hit's latest details is written there instead, in a part of its own
    for each load (see ``read_load_rejects``), and only the other hits are stored.
    """
    load_id = load_id or uuid.uuid4().hex
    if store.has_load(load_id):
        return LoadReport(0, 0)
    enriched = ing.enrich_hits(ing.taken_hits(search_pages), detail_pages, collect_bad=bool(rejects))
    if rejects:
        enriched = checkpointed(enriched)
        found = enriched.select("run_id", "page_no", "item_pos", "video_id", F.inline("bad_counters"))
        # a load that stopped halfway writes its part again when it is repeated
        found.write.mode("overwrite").parquet(f"{rejects}/load={load_id}")
        enriched = enriched.where(F.coalesce(F.size("bad_counters"), F.lit(0)) <= 0)
    return insert_if_new(store, enriched, LOAD_ORDER, load_id)


def read_load_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """One row per hit and counter that kept it from being stored, over all loads that wrote to ``rejects``."""
    return spark.read.schema(LOAD_REJECTS).parquet(rejects).select(*LOAD_REJECTS.names)


def video_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counters that are no integers among the details of the daily load's hits; all other hits are loaded."""
    rejects = new_run_dir(spark, "video_load_rejects")
    run_daily_video_load(_pages(spark, data_dir, "search_pages"), _pages(spark, data_dir, "detail_pages"),
                         video_store(spark, data_dir), rejects=rejects)
    return read_load_rejects(spark, rejects)


def daily_video_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored video table after loading every landed run."""
    store = video_store(spark, data_dir)
    run_daily_video_load(_pages(spark, data_dir, "search_pages"), _pages(spark, data_dir, "detail_pages"), store)
    return store.read()


def insert_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored video table after inserting the staged batch's unseen videos."""
    store = video_store(spark, data_dir)
    batch = ing.staged_batch_videos(_pages(spark, data_dir, "video_batch"))
    insert_if_new(store, batch, LOAD_ORDER)
    return store.read()


def video_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dry run of the daily load, per search run: hits on the taken pages, distinct
    videos among them, those already stored, and the videos the load would add
    (new ids whose first copy across all runs is in this run).

    Nothing is written. The first copy per id is a partial aggregate; stored ids
    are probed with the hits' distinct ids, so only the stored ``video_id``
    column is scanned.
    """
    hits = checkpointed(ing.taken_hits(_pages(spark, data_dir, "search_pages")))
    ids = hits.select("video_id").distinct()
    stored = (read_table(spark, data_dir, "raw_videos").select("video_id")
              .join(ids, "video_id", "left_semi").distinct().withColumn("_stored", F.lit(True)))
    firsts = hits.groupBy("video_id").agg(
        F.min_by("run_id", F.struct(*LOAD_ORDER)).alias("first_run"))
    per_id = (hits.select("run_id", "video_id").distinct()
              .join(firsts, "video_id").join(stored, "video_id", "left"))
    counts = per_id.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("distinct_videos"),
        F.count_if(F.col("_stored").isNotNull()).alias("already_stored"),
        F.count_if(F.col("_stored").isNull() & (F.col("first_run") == F.col("run_id"))).alias("to_add"))
    taken = hits.groupBy("run_id").agg(F.count(F.lit(1)).alias("taken_hits"))
    return taken.join(counts, "run_id").select("run_id", "taken_hits", "distinct_videos", "already_stored", "to_add")


def duplicate_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video ids occurring in more than one staged batch row, with row and run counts."""
    batch = _pages(spark, data_dir, "video_batch").where(F.col("video_id").isNotNull())
    return (batch.groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("run_id").alias("run_count"))
            .where(F.col("row_count") > 1))


def search_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search run: pages, failed fetches, hits, distinct and already stored videos, taken pages.

    The landed pages are parsed once (latest successful fetch per page) and both
    the hits and the page caps are derived from that one frame. Stored ids are
    probed with the runs' distinct ids, so only the stored ``video_id`` column
    is scanned.
    """
    raw = _pages(spark, data_dir, "search_pages")
    fetches = raw.groupBy("run_id").agg(
        F.count_distinct("page_no").alias("pages"),
        F.count_if(F.col("body").isNull()).alias("failed_fetches"))
    bodies = checkpointed(search_page_bodies(raw))
    hits = hits_of_pages(bodies)
    run_videos = hits.groupBy("run_id", "video_id").agg(F.count(F.lit(1)).alias("_n"))
    stored = (read_table(spark, data_dir, "raw_videos").select("video_id")
              .join(run_videos.select("video_id").distinct(), "video_id", "left_semi")
              .withColumn("_stored", F.lit(1)))
    per_run = (run_videos.join(stored, "video_id", "left").groupBy("run_id")
               .agg(F.sum("_n").alias("hits"), F.count(F.lit(1)).alias("distinct_videos"),
                    F.count("_stored").alias("already_stored")))
    taken = ing.cap_search_pages(ing.page_sizes(bodies)).groupBy("run_id").agg(F.count(F.lit(1)).alias("taken_pages"))
    zero = F.lit(0).cast("long")
    out = fetches.join(per_run, "run_id", "left").join(taken, "run_id", "left")
    return out.select("run_id", "pages", "failed_fetches",
                      *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
                        ["hits", "distinct_videos", "already_stored", "taken_pages"]])


def coverage_gaps(search_pages: DataFrame, since, as_of) -> DataFrame:
    """The longest periods of publish times in [since, as_of) that no search run covers.

    A run covers the time up to the fetch of its first page: from its start bound if
    it read all results, otherwise from the oldest hit that it took.
    """
    taken = ing.cap_search_pages(ing.landed_page_sizes(search_pages)).select("run_id", "page_no")
    bodies = checkpointed(search_page_bodies(search_pages.join(taken, ["run_id", "page_no"], "left_semi")))
    runs = bodies.groupBy("run_id").agg(
        F.max_by(F.col("next_page_token").isNull(), "page_no").alias("complete"),
        F.min(F.when(F.col("page_no") == 1, F.col("fetched_at"))).alias("end"))
    oldest = hits_of_pages(bodies).groupBy("run_id").agg(F.min("published_at").alias("oldest"))
    first, last, bound = ts_literal(since), ts_literal(as_of), ing.run_start_bound(F.col("run_id"), as_of)
    reach = F.when(F.col("complete"), bound).when(F.col("oldest").isNotNull(), F.greatest("oldest", bound))
    covered = (runs.join(oldest, "run_id", "left").withColumn("reach", reach).where(F.col("reach") < F.col("end"))
               .select(F.greatest("reach", first).alias("start"), F.least("end", last).alias("end")).where("start < end"))
    edges = search_pages.sparkSession.range(2).select(*(F.when(F.col("id") == 0, first).otherwise(last).alias(c)
                                                        for c in ("start", "end")))
    # one row for each run, so a single task can go through them
    before = Window.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.unionByName(edges).select(F.max("end").over(before).alias("gap_start"), F.col("start").alias("gap_end"))
    micros = F.unix_micros(F.col("gap_end").cast("timestamp")) - F.unix_micros(F.col("gap_start").cast("timestamp"))
    return gaps.where("gap_start < gap_end").withColumn("hours", micros / F.lit(3_600_000_000.0))


def search_coverage_gaps(spark: SparkSession, data_dir: str, since=FIRST_SCHEDULED_DAY, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish periods that no search run has covered, to plan a backfill."""
    return coverage_gaps(_pages(spark, data_dir, "search_pages"), since, as_of)


def video_stat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per video and run, the statistics of the run's latest copy and the views gained
    since the video's previous row. Windows are per video (a handful of runs each)."""
    items = detail_items(_pages(spark, data_dir, "detail_pages"))
    per_run = (items.groupBy("video_id", "run_id")
               .agg(F.max_by(F.struct("fetched_at", "view_count", "like_count", "comment_count"),
                             F.struct("fetched_at", "batch_no", "item_pos")).alias("_w"))
               .select("video_id", "run_id", "_w.*"))
    prev = F.lag("view_count").over(Window.partitionBy("video_id").orderBy("fetched_at", "run_id"))
    return per_run.withColumn("views_gained", F.col("view_count") - prev)


# ---------------------------------------------------------------- the results in DuckDB SQL

DUPLICATE_VIDEO_IDS_SQL = """SELECT video_id, count(*) AS row_count, count(DISTINCT run_id) AS run_count
FROM video_batch WHERE video_id IS NOT NULL GROUP BY video_id HAVING count(*) > 1"""

INSERT_NEW_VIDEOS_SQL = """WITH firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_ts, run_id, page_no, item_pos) AS rn
    FROM video_batch WHERE video_id IS NOT NULL AND video_id <> '') WHERE rn = 1)
SELECT load_ts, video_id, channel_id, published_at, title, view_count, like_count, raw_payload, comment_count,
  dislike_count, favorite_count, duration_raw, has_caption, topic_categories, category_id FROM raw_videos
UNION ALL
SELECT load_ts, video_id, channel_id, (try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'), title,
  coalesce(view_count, 0), coalesce(like_count, 0), raw_payload, coalesce(comment_count, 0),
  coalesce(dislike_count, 0), coalesce(favorite_count, 0), duration_raw, has_caption, topic_categories, category_id
FROM firsts WHERE video_id NOT IN (SELECT video_id FROM raw_videos)"""
