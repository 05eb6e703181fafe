"""Channel jobs: flatten and normalize refresh responses, merge, report, prune and export.

Each job takes (spark, data_dir). Merges never touch the stored table in
``data_dir``: it is version 0 of a snapshot table whose new versions are
written under the shared work folder, and the job returns the published table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vidmart.operators import channels as ch
from vidmart.operators.models import DEFAULT_AS_OF
from vidmart.operators.ranking import global_rank, top_k_rank
from vidmart.schemas import CHANNEL_REJECTS, RAW_CHANNEL_COLUMNS, RAW_CHANNELS
from vidmart.session import checkpointed, new_run_dir, use_utc
from vidmart.sinks.export import export_csv, read_exported_csv
from vidmart.sinks.tables import AppendOnlyStore, SnapshotTable
from vidmart.sources.pages import read_channel_items
from vidmart.sources.tables import read_table, table_path

REFRESH_LIMIT = 1000
PER_RUN = 300
BATCH_SIZE = 50


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def channel_snapshots(spark: SparkSession, data_dir: str) -> SnapshotTable:
    """A snapshot table whose version 0 is the stored channel table in ``data_dir``."""
    return SnapshotTable(spark, new_run_dir(spark, "raw_channels"), RAW_CHANNELS,
                         base=table_path(data_dir, "raw_channels"))


@dataclass
class MergeReport:
    version: int
    inserted: int
    updated: int
    unchanged: int
    rejects: str | None = None  # folder with the rejected rows and their reasons
    runs: str | None = None  # folder with requested, processed and success rate of each refresh run


def publish_merge(table: SnapshotTable, winners: DataFrame, original: DataFrame | None = None) -> MergeReport:
    """Merge ``winners`` into the current version and publish the result as the next one.

    ``original`` is the table that a run of several merges began with (default:
    the current version); only its channels keep their ``published_at``.
    """
    merged, actions = ch.merge_newer(table.read(), winners, original), Observation()
    version = table.publish(merged, sort_by=["channel_id"], counts=(actions, [
        F.count_if(F.col("action") == a).alias(a) for a in ("inserted", "updated", "unchanged")]))
    return MergeReport(version, **actions.get)


# ---------------------------------------------------------------- refresh responses


def channel_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_channel_items(_read(spark, data_dir, "channel_pages"))


def normalized_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.normalize_channels(channel_items(spark, data_dir))


def validated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.with_rejection_reason(normalized_channels(spark, data_dir))


def channel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalized item with its rejection reason (null for a valid row)."""
    return validated_items(spark, data_dir).select("run_id", "batch_no", "item_pos", "load_ts", "channel_id", "reason")


def run_weekly_refresh(spark: SparkSession, channel_pages: DataFrame, table: SnapshotTable,
                       quarantine: str | None = None) -> MergeReport:
    """The weekly refresh: items -> normalize -> validate -> newest per id -> merge -> publish.

    The report names the folder with each run's requested and processed channels.
    """
    items = ch.with_rejection_reason(ch.normalize_channels(read_channel_items(channel_pages)))
    if quarantine:
        items.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine)
    valid = items.where(F.col("reason").isNull())
    runs = new_run_dir(spark, "channel_refresh_runs")
    ch.refresh_report(channel_pages, valid, table.read()).write.parquet(runs)
    return replace(publish_merge(table, ch.item_winners(valid)), rejects=quarantine, runs=runs)


def weekly_channel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored channel table after the refresh over all landed channel responses."""
    table = channel_snapshots(spark, data_dir)
    run_weekly_refresh(spark, _read(spark, data_dir, "channel_pages"), table,
                       quarantine=new_run_dir(spark, "channel_rejects"))
    return table.read()


def channel_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refresh run: requested, processed, success rate, low-rate and nothing-processed flags."""
    pages = _read(spark, data_dir, "channel_pages")
    items = ch.with_rejection_reason(ch.normalize_channels(read_channel_items(pages, repeats=True)))
    valid = items.where(F.col("reason").isNull())
    return ch.refresh_report(pages, valid, _read(spark, data_dir, "raw_channels"))


def channel_batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.batch_coverage(_read(spark, data_dir, "channel_pages"))


def missing_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.missing_ids(_read(spark, data_dir, "channel_pages"))


def channel_quarantine(spark: SparkSession) -> AppendOnlyStore:
    """An empty table for rejected channel items, to be kept across refreshes."""
    return AppendOnlyStore(spark, new_run_dir(spark, "channel_quarantine"), CHANNEL_REJECTS)


def quarantine_rejects(table: AppendOnlyStore, channel_pages: DataFrame) -> int:
    """Add the rejected items of some runs' pages as one part; returns how many are new.

    Items that the table has already stay as they are, so a run can be repeated,
    also with pages that landed later, and runs can come in any order.
    """
    key = ["run_id", "batch_no", "item_pos", "load_ts"]
    found = ch.rejected_items(read_channel_items(channel_pages))
    return table.append(found.join(table.read().select(*key), key, "left_anti"))


def channel_refresh_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected items of all refresh runs with their reason and their values as sent."""
    table = channel_quarantine(spark)
    quarantine_rejects(table, _read(spark, data_dir, "channel_pages"))
    return table.read()


# ---------------------------------------------------------------- staged channel batch


def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each channel, stored or staged, with its validity period."""
    return ch.channel_versions(_read(spark, data_dir, "raw_channels"), _read(spark, data_dir, "channel_batch"))


def latest_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest staged row per exact channel id (null ids form one group), no validation."""
    batch = _read(spark, data_dir, "channel_batch")
    keep = [c for c in RAW_CHANNEL_COLUMNS if c != "channel_id"]
    winner = F.max_by(F.struct(*keep), F.struct("load_ts", *ch.BATCH_TIE_ORDER))
    return batch.groupBy("channel_id").agg(winner.alias("_w")).select("channel_id", *[f"_w.{c}" for c in keep])


def run_channel_upsert(spark: SparkSession, table: SnapshotTable, batch: DataFrame) -> MergeReport:
    """Merge the valid rows of a staged batch; the rejected ones are written with their reason."""
    rejects = new_run_dir(spark, "channel_batch_rejects")
    ch.batch_rejects(batch).where(F.col("reason").isNotNull()).write.parquet(rejects)
    return replace(publish_merge(table, ch.batch_winners(batch)), rejects=rejects)


def upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored channel table after the newer-wins upsert of the staged batch."""
    table = channel_snapshots(spark, data_dir)
    run_channel_upsert(spark, table, _read(spark, data_dir, "channel_batch"))
    return table.read()


def channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For staged winners that would update a stored row: changes since the stored load."""
    new = ch.batch_winners(_read(spark, data_dir, "channel_batch"))
    old = _read(spark, data_dir, "raw_channels")
    j = new.alias("n").join(old.alias("o"), "channel_id").where(F.col("n.load_ts") > F.col("o.load_ts"))

    def delta(c):
        return (F.coalesce(F.col(f"n.{c}"), F.lit(0)) - F.coalesce(F.col(f"o.{c}"), F.lit(0))).cast("long")
    return j.select("channel_id", F.col("o.load_ts").alias("stored_load_ts"), F.col("n.load_ts").alias("new_load_ts"),
                    delta("subscriber_count").alias("subscriber_delta"), delta("view_count").alias("view_delta"),
                    delta("video_count").alias("video_delta"))


def raw_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.constraint_violations(_read(spark, data_dir, "channel_batch"))


# ---------------------------------------------------------------- stored channels


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.channel_stats(_read(spark, data_dir, "raw_channels"))


@dataclass
class PruneReport:
    version: int
    removed: str  # folder with the removed channel ids


def run_stale_prune(spark: SparkSession, table: SnapshotTable, videos: DataFrame, as_of, days: int) -> PruneReport:
    """Publish ``table`` without its stale channels and write down which ids went."""
    flagged = checkpointed(ch.prune_stale_channels(table.read(), videos, as_of, days))
    removed = new_run_dir(spark, "stale_channels")
    flagged.where(F.col("stale")).select("channel_id").write.parquet(removed)
    version = table.publish(flagged.where(~F.col("stale")).drop("stale"), sort_by=["channel_id"])
    return PruneReport(version, removed)


def stale_channel_prune(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Kept channels after removing stale ones, published as a new snapshot."""
    table = channel_snapshots(spark, data_dir)
    run_stale_prune(spark, table, _read(spark, data_dir, "raw_videos"), as_of, days)
    return table.read()


def stale_channel_ids(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """The channel ids the prune removes."""
    flagged = ch.prune_stale_channels(_read(spark, data_dir, "raw_channels"), _read(spark, data_dir, "raw_videos"),
                                      as_of, days)
    return flagged.where(F.col("stale")).select("channel_id")


def channel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored channels as headered CSV ordered by name, and read the files back."""
    path = new_run_dir(spark, "channel_export")
    export_csv(_read(spark, data_dir, "raw_channels"), path, ["channel_name", "channel_id"])
    return read_exported_csv(spark, path, RAW_CHANNELS)


def channel_refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels referenced by videos with no stored row: video count and publish span."""
    videos = _read(spark, data_dir, "raw_videos")
    cid = F.col("channel_id")
    per_channel = (videos.where(cid.isNotNull() & (F.trim(cid) != "")).groupBy("channel_id")
                   .agg(F.count(F.lit(1)).alias("videos"), F.min("published_at").alias("first_published"),
                        F.max("published_at").alias("last_published")))
    return per_channel.join(_read(spark, data_dir, "raw_channels").select("channel_id"), "channel_id", "left_anti")


def distinct_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.distinct_channel_ids(_read(spark, data_dir, "raw_videos"))


def refresh_batches(ranked: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Cut ranked ids into request batches; each batch lists its ids in rank order."""
    b = ranked.withColumn("batch_no", (F.floor((F.col("rank") - 1) / size) + 1).cast("int"))
    lists = b.groupBy("batch_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "channel_id"))),
                                 lambda x: x["channel_id"]), ",").alias("requested_ids"))
    # at most (rows / size) batches; each list holds at most ``size`` ids
    return b.join(lists, "batch_no")


def channels_to_refresh(videos: DataFrame, limit: int | None = REFRESH_LIMIT,
                        per_run: int | None = PER_RUN) -> DataFrame:
    """Referenced channel ids in ascending binary order, the first min(limit, per_run)
    of them (either may be None for no cap), ranked and cut into batches of 50."""
    ids = ch.distinct_channel_ids(videos)
    caps = [c for c in (limit, per_run) if c is not None]
    order = [F.col("channel_id").asc()]
    ranked = top_k_rank(ids, order, min(caps)) if caps else global_rank(ids, order)
    out = refresh_batches(ranked)
    return out.select("channel_id", F.col("rank").cast("int").alias("rank"), "batch_no", "requested_ids")


def channel_refresh_requests(spark: SparkSession, data_dir: str, limit: int | None = REFRESH_LIMIT,
                             per_run: int | None = PER_RUN) -> DataFrame:
    """The ids the weekly refresh requests: lowest ids first, capped, in batches of 50."""
    return channels_to_refresh(_read(spark, data_dir, "raw_videos"), limit, per_run)


def fair_channel_rotation(spark: SparkSession, data_dir: str, per_run: int = PER_RUN) -> DataFrame:
    """A refresh rotation over every referenced channel instead of the lowest ids.

    Channels never refreshed come first, then the longest unrefreshed (oldest
    stored load_ts), then by id. ``wave`` is the weekly run that refreshes the
    channel (``per_run`` channels per run) and ``batch_no`` the request batch
    within that run, so after ``max(wave)`` weeks every channel was refreshed once.
    """
    ids = distinct_channel_ids(spark, data_dir)
    stored = _read(spark, data_dir, "raw_channels").select("channel_id", F.col("load_ts").alias("last_refreshed"))
    cands = ids.join(stored, "channel_id", "left")
    ranked = global_rank(cands, [F.col("last_refreshed").asc_nulls_first(), F.col("channel_id").asc()])
    pos = F.col("rank") - 1
    waved = ranked.select("channel_id", "last_refreshed", "rank",
                          (F.floor(pos / per_run) + 1).cast("int").alias("wave"),
                          (F.floor((pos % per_run) / BATCH_SIZE) + 1).cast("int").alias("batch_no"))
    lists = waved.groupBy("wave", "batch_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "channel_id"))),
                                 lambda x: x["channel_id"]), ",").alias("requested_ids"))
    return waved.join(lists, ["wave", "batch_no"]).select(
        "channel_id", "last_refreshed", "rank", "wave", "batch_no", "requested_ids")


# ---------------------------------------------------------------- the results in DuckDB SQL

_VALID_ID = "regexp_full_match(channel_id, 'UC[A-Za-z0-9_-]+')"

_BATCH_WINNERS = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY load_ts DESC, channel_name DESC NULLS LAST,
      description DESC NULLS LAST, country DESC NULLS LAST, view_count DESC NULLS LAST,
      subscriber_count DESC NULLS LAST, video_count DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
  FROM channel_batch
  WHERE channel_id IS NOT NULL AND {_VALID_ID} AND channel_name IS NOT NULL AND channel_name <> '')
WHERE rn = 1"""

_STORED_FORM = """SELECT channel_id, channel_name, coalesce(description, '') AS description,
  (try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS published_at, country,
  coalesce(view_count, 0) AS view_count, coalesce(subscriber_count, 0) AS subscriber_count,
  coalesce(video_count, 0) AS video_count, load_ts"""

UPSERT_CHANNELS_SQL = f"""WITH w AS ({_STORED_FORM} FROM ({_BATCH_WINNERS}))
SELECT s.channel_id,
  CASE WHEN w.load_ts > s.load_ts THEN w.channel_name ELSE s.channel_name END AS channel_name,
  CASE WHEN w.load_ts > s.load_ts THEN w.description ELSE s.description END AS description,
  s.published_at,
  CASE WHEN w.load_ts > s.load_ts THEN w.country ELSE s.country END AS country,
  CASE WHEN w.load_ts > s.load_ts THEN w.view_count ELSE s.view_count END AS view_count,
  CASE WHEN w.load_ts > s.load_ts THEN w.subscriber_count ELSE s.subscriber_count END AS subscriber_count,
  CASE WHEN w.load_ts > s.load_ts THEN w.video_count ELSE s.video_count END AS video_count,
  CASE WHEN w.load_ts > s.load_ts THEN w.load_ts ELSE s.load_ts END AS load_ts
FROM raw_channels s LEFT JOIN w ON w.channel_id = s.channel_id
UNION ALL
SELECT w.* FROM w WHERE w.channel_id NOT IN (SELECT channel_id FROM raw_channels)"""

CHANNEL_GROWTH_SQL = f"""WITH w AS ({_STORED_FORM} FROM ({_BATCH_WINNERS}))
SELECT w.channel_id, s.load_ts AS stored_load_ts, w.load_ts AS new_load_ts,
  coalesce(w.subscriber_count, 0) - coalesce(s.subscriber_count, 0) AS subscriber_delta,
  coalesce(w.view_count, 0) - coalesce(s.view_count, 0) AS view_delta,
  coalesce(w.video_count, 0) - coalesce(s.video_count, 0) AS video_delta
FROM w JOIN raw_channels s ON s.channel_id = w.channel_id WHERE w.load_ts > s.load_ts"""

LATEST_CHANNEL_ROWS_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY load_ts DESC, channel_name DESC NULLS LAST,
      description DESC NULLS LAST, country DESC NULLS LAST, view_count DESC NULLS LAST,
      subscriber_count DESC NULLS LAST, video_count DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
  FROM channel_batch) WHERE rn = 1"""

RAW_CONSTRAINT_VIOLATIONS_SQL = f"""SELECT 'null_id' AS rule, channel_id, load_ts FROM channel_batch WHERE channel_id IS NULL
UNION ALL SELECT 'bad_id', channel_id, load_ts FROM channel_batch WHERE channel_id IS NOT NULL AND NOT {_VALID_ID}
UNION ALL SELECT 'null_name', channel_id, load_ts FROM channel_batch WHERE channel_name IS NULL
UNION ALL SELECT 'null_load_ts', channel_id, load_ts FROM channel_batch WHERE load_ts IS NULL"""

CHANNEL_SUMMARY_SQL = """SELECT count(*) AS total_channels, count(DISTINCT country) AS unique_countries,
  count(*) FILTER (WHERE channel_name IS NULL OR channel_name = '') AS channels_without_name,
  max(load_ts) AS last_updated, coalesce(avg(subscriber_count), 0.0) AS avg_subscribers
FROM raw_channels"""

_STALE_WHERE = """load_ts < TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 90 DAY AND channel_id NOT IN (
  SELECT channel_id FROM raw_videos WHERE channel_id IS NOT NULL
    AND published_at > TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 90 DAY)"""

STALE_CHANNEL_PRUNE_SQL = f"SELECT * FROM raw_channels WHERE NOT ({_STALE_WHERE})"

STALE_CHANNEL_IDS_SQL = f"SELECT channel_id FROM raw_channels WHERE {_STALE_WHERE}"

CHANNEL_EXPORT_SQL = "SELECT * FROM raw_channels"

DISTINCT_CHANNEL_IDS_SQL = """SELECT DISTINCT channel_id FROM raw_videos
WHERE channel_id IS NOT NULL AND trim(channel_id, ' ') <> ''"""

CHANNEL_REFRESH_BACKLOG_SQL = """SELECT channel_id, count(*) AS videos, min(published_at) AS first_published,
  max(published_at) AS last_published
FROM raw_videos WHERE channel_id IS NOT NULL AND trim(channel_id, ' ') <> ''
  AND channel_id NOT IN (SELECT channel_id FROM raw_channels)
GROUP BY channel_id"""

CHANNEL_HISTORY_SQL = f"""WITH staged AS ({_STORED_FORM} FROM (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, load_ts ORDER BY channel_name DESC NULLS LAST,
        description DESC NULLS LAST, country DESC NULLS LAST, view_count DESC NULLS LAST,
        subscriber_count DESC NULLS LAST, video_count DESC NULLS LAST) AS rn
    FROM channel_batch
    WHERE channel_id IS NOT NULL AND {_VALID_ID} AND channel_name IS NOT NULL AND channel_name <> '')
  WHERE rn = 1)),
seen AS (
  SELECT *, row(channel_name, description, country, view_count, subscriber_count, video_count)::VARCHAR AS v FROM (
    SELECT * FROM raw_channels UNION ALL
    SELECT * FROM staged WHERE (channel_id, load_ts) NOT IN (SELECT (channel_id, load_ts) FROM raw_channels))),
begun AS (
  SELECT * FROM (SELECT *, lag(v) OVER (PARTITION BY channel_id ORDER BY load_ts) AS before FROM seen)
  WHERE before IS DISTINCT FROM v)
SELECT channel_id, load_ts AS valid_from, lead(load_ts) OVER w AS valid_to, lead(load_ts) OVER w IS NULL AS is_current,
  channel_name, description, country, view_count, subscriber_count, video_count
FROM begun WINDOW w AS (PARTITION BY channel_id ORDER BY load_ts)"""
