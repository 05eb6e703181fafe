"""Channel refresh logic: normalization, validation, newest-wins upsert and run reports.

The stored channel table keeps one row per channel id; an incoming row replaces
it only when its load_ts is strictly newer, and published_at of a stored
channel never changes. Each merge produces a complete new table (see
``vidmart.sinks.tables.SnapshotTable``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmart.functions.text import is_valid_channel_id, strip_unicode
from vidmart.operators.models import ts_literal
from vidmart.schemas import CHANNEL_COUNTERS, CHANNEL_REJECTS, RAW_CHANNEL_COLUMNS
from vidmart.sources.pages import ITEM_TEXTS, latest_fetch, utc_timestamp

DESCRIPTION_CHARS = 1000
BATCH_TIE_ORDER = ["channel_name", "description", "country", "view_count", "subscriber_count",
                   "video_count", "published_at"]
LOW_RATE = 80.0


def lenient_long(text: Column) -> Column:
    """Counter text as an integer: 0 when absent, null when not an integer."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(text.try_cast("long"))


def normalize_channels(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The nine stored columns from raw channel items (plus the item's keys and the columns to ``keep``)."""
    return items.select(
        "run_id", "batch_no", "item_pos", "channel_id",
        F.coalesce(strip_unicode(F.col("title")), F.lit("")).alias("channel_name"),
        F.coalesce(F.substring("description", 1, DESCRIPTION_CHARS), F.lit("")).alias("description"),
        utc_timestamp(F.col("published_at")).alias("published_at"),
        "country",
        *[lenient_long(F.col(c)).alias(c) for c in CHANNEL_COUNTERS],
        F.col("fetched_at").alias("load_ts"), *(keep or []),
    )


def rejection_reason() -> Column:
    """The first failed rule of a normalized channel row, or null for a valid row."""
    cid = F.col("channel_id")
    bad_counter = F.lit(False)
    for c in CHANNEL_COUNTERS:
        bad_counter = bad_counter | F.col(c).isNull()
    return (F.when(cid.isNull() | (cid == ""), "missing_id")
            .when(~is_valid_channel_id(cid), "bad_id")
            .when(F.col("channel_name") == "", "empty_name")
            .when(bad_counter, "bad_counter"))


def with_rejection_reason(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("reason", rejection_reason())


def rejected_items(items: DataFrame) -> DataFrame:
    """Raw channel items that the refresh doesn't save, with the reason and their values as sent."""
    sent = F.struct("title", *CHANNEL_COUNTERS).alias("sent")
    checked = with_rejection_reason(normalize_channels(items.select("*", sent), ["sent"]))
    return checked.where(F.col("reason").isNotNull()).select(
        "run_id", "batch_no", "item_pos", "load_ts", "reason", "channel_id", "sent.*").select(*CHANNEL_REJECTS.names)


def merge_newer(stored: DataFrame, winners: DataFrame, original: DataFrame | None = None) -> DataFrame:
    """Insert new ids; update a stored id (except published_at) only when the
    incoming load_ts is strictly newer. Adds ``action``: inserted, updated or unchanged.

    With ``original``, the table before the first of several merges, channels that
    are not in it count as new throughout: their newest row gives published_at too.
    """
    first_seen = F.lit(True)
    if original is not None:
        known = original.select("channel_id").join(winners.select("channel_id"), "channel_id", "left_semi")
        winners = winners.join(known.withColumn("_known", F.lit(True)), "channel_id", "left")
        first_seen = F.col("w__known").isNotNull()
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in RAW_CHANNEL_COLUMNS])
    w = winners.select(*[F.col(c).alias(f"w_{c}") for c in winners.columns])
    j = s.join(w, F.col("s_channel_id") == F.col("w_channel_id"), "full_outer")
    action = (F.when(F.col("s_channel_id").isNull(), "inserted")
              .when(F.col("w_channel_id").isNotNull() & (F.col("w_load_ts") > F.col("s_load_ts")), "updated")
              .otherwise("unchanged"))
    j = j.withColumn("action", action)
    cols = []
    for c in RAW_CHANNEL_COLUMNS:
        if c == "channel_id":
            cols.append(F.coalesce(F.col("s_channel_id"), F.col("w_channel_id")).alias(c))
        elif c == "published_at":
            cols.append(F.when((F.col("action") == "inserted") | ((F.col("action") == "updated") & ~first_seen),
                               F.col("w_published_at"))
                        .otherwise(F.col("s_published_at")).alias(c))
        else:
            cols.append(F.when(F.col("action") == "unchanged", F.col(f"s_{c}"))
                        .otherwise(F.col(f"w_{c}")).alias(c))
    return j.select(*cols, "action")


def batch_rejects(batch: DataFrame) -> DataFrame:
    """Staged channel rows that may not be upserted, with the reason."""
    cid, name = F.col("channel_id"), F.col("channel_name")
    reason = (F.when(cid.isNull(), "missing_id")
              .when(~is_valid_channel_id(cid), "bad_id")
              .when(name.isNull() | (name == ""), "empty_name"))
    return batch.withColumn("reason", reason)


def batch_in_stored_form(valid: DataFrame) -> DataFrame:
    """Staged rows as stored: published_at parsed from UTC text, null description '' and counters 0."""
    zero = F.lit(0).cast("long")
    return valid.select(
        "channel_id", "channel_name",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        utc_timestamp(F.col("published_at")).alias("published_at"),
        "country", *[F.coalesce(F.col(c), zero).alias(c) for c in CHANNEL_COUNTERS], "load_ts")


def batch_winners(batch: DataFrame, keys: tuple[str, ...] = ("channel_id",)) -> DataFrame:
    """Per valid staged id (or other ``keys``), the newest row (ties: greatest by the value columns, nulls lowest)."""
    valid = batch_rejects(batch).where(F.col("reason").isNull()).drop("reason")
    winner = F.max_by(F.struct(*[c for c in RAW_CHANNEL_COLUMNS if c not in keys]),
                      F.struct("load_ts", *BATCH_TIE_ORDER))
    raw = valid.groupBy(*keys).agg(winner.alias("_w")).select(*keys, "_w.*")
    return batch_in_stored_form(raw)


VERSION_VALUES = ["channel_name", "description", "country", *CHANNEL_COUNTERS]


def channel_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Every version of a channel among the stored and the valid staged rows, with the period in which it held.

    Of rows with one load time the stored one counts, else the upsert's winner.
    Neighbouring rows with equal values are one version. A period ends where the
    next one begins, so a channel's periods leave no gap, and the last is current.
    The windows run over one channel's refreshes.
    """
    key = ("channel_id", "load_ts")
    rows = (stored.select(*RAW_CHANNEL_COLUMNS, F.lit(True).alias("_stored"))
            .unionByName(batch_winners(batch, key).withColumn("_stored", F.lit(False)))
            .groupBy(*key).agg(F.max_by(F.struct(*VERSION_VALUES), "_stored").alias("_v")))
    in_time = Window.partitionBy("channel_id").orderBy("load_ts")
    begins = rows.withColumn("_same", F.lag("_v").over(in_time).eqNullSafe(F.col("_v"))).where(~F.col("_same"))
    ends = F.lead("load_ts").over(in_time)
    return begins.select("channel_id", F.col("load_ts").alias("valid_from"), ends.alias("valid_to"),
                         ends.isNull().alias("is_current"), "_v.*")


def item_winners(valid_items: DataFrame) -> DataFrame:
    """Per valid refreshed id, the newest item; ties go to the latest (run_id, batch_no, position)."""
    winner = F.max_by(F.struct(*[c for c in RAW_CHANNEL_COLUMNS if c != "channel_id"]),
                      F.struct("load_ts", "run_id", "batch_no", "item_pos"))
    return valid_items.groupBy("channel_id").agg(winner.alias("_w")).select("channel_id", "_w.*")


def requested_count(requested_ids: Column) -> Column:
    return F.size(F.filter(F.split(requested_ids, ","), lambda x: x != "")).cast("long")


def refresh_report(channel_pages: DataFrame, valid_items: DataFrame, stored: DataFrame) -> DataFrame:
    """Per run, with runs applied in order of their earliest fetch.

    A run processes an id when it inserts it (not stored before) or updates it
    (its newest item is strictly newer than everything stored so far). The
    window runs per channel id over that id's runs only.
    """
    run_start = channel_pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    per_run = (valid_items.groupBy("run_id", "channel_id")
               .agg(F.max("load_ts").alias("load_ts"))
               .join(run_start, "run_id"))
    prior = stored.select("channel_id", F.col("load_ts").alias("stored_ts"))
    seq = Window.partitionBy("channel_id").orderBy("run_start", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    applied = (per_run.join(prior, "channel_id", "left")
               .withColumn("prev", F.greatest(F.col("stored_ts"), F.max("load_ts").over(seq)))
               .withColumn("hit", F.col("prev").isNull() | (F.col("load_ts") > F.col("prev"))))
    processed = applied.where("hit").groupBy("run_id").agg(F.count_distinct("channel_id").alias("processed"))
    batches = latest_fetch(channel_pages.select("run_id", "batch_no", "fetched_at", "requested_ids"),
                           ["run_id", "batch_no"], non_null_body=False)
    requested = batches.groupBy("run_id").agg(F.sum(requested_count(F.col("requested_ids"))).alias("requested"))
    out = requested.join(processed, "run_id", "left").select(
        "run_id", F.coalesce("requested", F.lit(0).cast("long")).alias("requested"),
        F.coalesce("processed", F.lit(0).cast("long")).alias("processed"))
    rate = F.when(F.col("requested") > 0, F.col("processed") / F.col("requested") * 100.0).otherwise(F.lit(0.0))
    return out.withColumn("success_rate", rate).select(
        "run_id", "requested", "processed", "success_rate",
        (F.col("success_rate") < LOW_RATE).alias("low_rate"),
        (F.col("processed") == 0).alias("nothing_processed"))


def batch_coverage(channel_pages: DataFrame) -> DataFrame:
    """Per request batch (latest fetch), ids requested, items returned and failure."""
    batches = latest_fetch(channel_pages, ["run_id", "batch_no"], non_null_body=False)
    items = F.from_json("body", ITEM_TEXTS).getField("items")
    returned = F.coalesce(F.size(items), F.lit(0))
    returned = F.when(returned < 0, 0).otherwise(returned)
    return batches.select(
        "run_id", "batch_no", requested_count(F.col("requested_ids")).alias("requested"),
        returned.cast("long").alias("returned"),
        (F.col("body").isNull() | (F.coalesce(F.size(items), F.lit(-1)) <= 0)).alias("failed"))


def missing_ids(channel_pages: DataFrame, sample_size: int = 5) -> DataFrame:
    """Per request batch (latest fetch), requested ids not returned, with a sorted sample."""
    batches = latest_fetch(channel_pages, ["run_id", "batch_no"], non_null_body=False)
    items = F.coalesce(F.from_json("body", ITEM_TEXTS).getField("items"), F.array().cast("array<string>"))
    returned = F.transform(items, lambda x: F.get_json_object(x, "$.id"))
    requested = F.array_distinct(F.filter(F.split(F.col("requested_ids"), ","), lambda x: x != ""))
    miss = batches.select("run_id", "batch_no", F.array_except(requested, returned).alias("_m"))
    return miss.where(F.size("_m") > 0).select(
        "run_id", "batch_no", F.size("_m").cast("long").alias("missing_count"),
        F.slice(F.array_sort("_m"), 1, sample_size).alias("sample"))


def channel_stats(channels: DataFrame) -> DataFrame:
    """One summary row; an empty table gives 0, 0, null, null, 0.0."""
    name = F.col("channel_name")
    return channels.agg(
        F.count(F.lit(1)).alias("total_channels"),
        F.count_distinct("country").alias("unique_countries"),
        F.count_if(name.isNull() | (name == "")).alias("channels_without_name"),
        F.max("load_ts").alias("last_updated"),
        F.coalesce(F.avg("subscriber_count"), F.lit(0.0)).alias("avg_subscribers"),
    )


def prune_stale_channels(channels: DataFrame, videos: DataFrame, as_of: dt.datetime | str,
                         days: int = 90) -> DataFrame:
    """Flags channels with no video published after the cutoff and loaded before it.

    Adds boolean ``stale``. Recent videos are reduced to distinct channel ids
    (a partial aggregate, so a hot channel costs one row per task) and joined once.
    """
    cutoff = ts_literal(as_of) - F.make_dt_interval(F.lit(days))
    recent = (videos.where(F.col("published_at") > cutoff).select("channel_id")
              .where(F.col("channel_id").isNotNull()).distinct().withColumn("_recent", F.lit(True)))
    j = channels.join(recent, "channel_id", "left")
    return j.withColumn("stale", F.col("_recent").isNull() & (F.col("load_ts") < cutoff)).drop("_recent")


def distinct_channel_ids(videos: DataFrame) -> DataFrame:
    """Referenced channel ids that are not null or blank (spaces), untrimmed."""
    cid = F.col("channel_id")
    return videos.select("channel_id").where(cid.isNotNull() & (F.trim(cid) != "")).distinct()


def constraint_violations(batch: DataFrame) -> DataFrame:
    """One row per (staged row, broken stored-table constraint)."""
    cid = F.col("channel_id")
    rules = F.array(
        F.when(cid.isNull(), F.lit("null_id")),
        F.when(cid.isNotNull() & ~is_valid_channel_id(cid), F.lit("bad_id")),
        F.when(F.col("channel_name").isNull(), F.lit("null_name")),
        F.when(F.col("load_ts").isNull(), F.lit("null_load_ts")),
    )
    return batch.select(F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"), "channel_id", "load_ts")
