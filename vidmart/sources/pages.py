"""Flatten landed API responses (search, video-detail and channel pages).

Every landed response is one row: run, page or batch number, fetch time and
the JSON body (null for a failed fetch). Bodies are parsed with declared
schemas; ``items`` is first read as an array of raw JSON texts so that each
item can be kept verbatim and parsed on its own (one malformed item never
hides the rest of its page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vidmart.schemas import CHANNEL_ITEM, DETAIL_ITEM, SEARCH_BODY, SEARCH_ITEM

ITEM_TEXTS = StructType([StructField("items", ArrayType(StringType()), True)])


def utc_timestamp(text: Column) -> Column:
    """ISO 8601 text read as a UTC instant, as UTC wall clock; null when unparsable."""
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def strict_long(text: Column, what: str) -> Column:
    """An integer counter sent as text; null stays null and any other text fails the job."""
    value = text.try_cast("long")
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"non-integer {what}: "), text))).otherwise(value)


def latest_fetch(pages: DataFrame, keys: list[str], non_null_body: bool = True) -> DataFrame:
    """One row per page key: its latest fetch (by fetched_at), optionally among non-null bodies.

    Identical repeated rows collapse; the aggregate is a single shuffle on the
    page key, whose groups hold only the fetches of one page.
    """
    src = pages.where(F.col("body").isNotNull()) if non_null_body else pages
    other = [c for c in src.columns if c not in keys]
    latest = F.max(F.struct(F.col("fetched_at"), *[F.col(c) for c in other if c != "fetched_at"]))
    return (src.groupBy(*keys).agg(latest.alias("_latest"))
               .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in other]))


def explode_items(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of the body's items[], with its 0-based position and raw JSON text."""
    parsed = pages.select(*keep, F.from_json("body", ITEM_TEXTS).alias("_b"))
    return parsed.select(*keep, F.posexplode(F.col("_b.items")).alias("item_pos", "item_json"))


def parsed_search_pages(search_pages: DataFrame) -> DataFrame:
    """Each fetch with the page's token and item texts."""
    return search_pages.select("run_id", "page_no", "fetched_at",
                        F.from_json("body", SEARCH_BODY).alias("_b")).select(
        "run_id", "page_no", "fetched_at",
        F.col("_b.nextPageToken").alias("next_page_token"),
        F.coalesce(F.col("_b.items"), F.array().cast("array<string>")).alias("items"))


def search_page_bodies(search_pages: DataFrame) -> DataFrame:
    """Latest non-null fetch per (run_id, page_no), with the page's token and item texts."""
    return parsed_search_pages(latest_fetch(search_pages, ["run_id", "page_no"]))


def video_id_of(item_json: Column) -> Column:
    return F.get_json_object(item_json, "$.id.videoId")


def drop_hits_without_id(hits: DataFrame) -> DataFrame:
    return hits.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))


def hits_of_pages(pages: DataFrame) -> DataFrame:
    """One row per item of the given page bodies that carries a non-empty video id.

    ``item_pos`` is the index in items[] before dropping items without an id;
    ``load_ts`` is the page's fetch time; ``raw_payload`` is the whole item as sent.
    """
    items = pages.select("run_id", "page_no", "fetched_at",
                         F.posexplode("items").alias("item_pos", "item_json"))
    item = F.from_json("item_json", SEARCH_ITEM)
    return drop_hits_without_id(items.select(
        "run_id", "page_no", "item_pos", F.col("fetched_at").alias("load_ts"),
        item.id.videoId.alias("video_id"),
        item.snippet.channelId.alias("channel_id"),
        utc_timestamp(item.snippet.publishedAt).alias("published_at"),
        item.snippet.title.alias("title"),
        F.col("item_json").alias("raw_payload")))


def read_search_hits(search_pages: DataFrame) -> DataFrame:
    """One row per search item with a video id, over every page's latest
    successful fetch (no caps)."""
    return hits_of_pages(search_page_bodies(search_pages))


def _parsed_details(detail_pages: DataFrame) -> DataFrame:
    items = explode_items(detail_pages.where(F.col("body").isNotNull()),
                          ["run_id", "batch_no", "fetched_at"])
    return items.select("*", F.from_json("item_json", DETAIL_ITEM).alias("_i"))


#: Stored counters and their names in a detail item's statistics.
DETAIL_COUNTERS = {"view_count": "viewCount", "like_count": "likeCount", "comment_count": "commentCount",
                   "dislike_count": "dislikeCount", "favorite_count": "favoriteCount"}


def bad_counters() -> Column:
    """Name and text of the parsed item's counters that are there but are no integers."""
    sent = F.array(*[F.struct(F.lit(name).alias("counter"), F.col(f"_i.statistics.{field}").alias("value"))
                     for name, field in DETAIL_COUNTERS.items()])
    return F.filter(sent, lambda c: c["value"].isNotNull() & c["value"].try_cast("long").isNull())


def detail_items(detail_pages: DataFrame, collect_bad: bool = False) -> DataFrame:
    """Every item of every non-null detail body, parsed, with page keys and position.

    A counter that is no integer fails the job. With ``collect_bad`` it is null
    instead, and ``bad_counters`` lists its name and text.
    """
    def counter(name: str) -> Column:
        sent = F.col(f"_i.statistics.{DETAIL_COUNTERS[name]}")
        return (sent.try_cast("long") if collect_bad else strict_long(sent, DETAIL_COUNTERS[name])).alias(name)

    return _parsed_details(detail_pages).select(
        "run_id", "batch_no", "fetched_at", "item_pos",
        F.col("_i.id").alias("video_id"),
        F.col("_i.snippet.categoryId").alias("category_id"),
        *map(counter, DETAIL_COUNTERS),
        F.col("_i.contentDetails.duration").alias("duration"),
        F.col("_i.contentDetails.caption").alias("caption"),
        F.col("_i.topicDetails.topicCategories").alias("topic_categories"),
        *([bad_counters().alias("bad_counters")] if collect_bad else []),
    ).where(F.col("video_id").isNotNull())


DETAIL_VALUES = ["category_id", "view_count", "like_count", "comment_count", "dislike_count",
                 "favorite_count", "duration", "caption", "topic_categories"]


def read_video_details(detail_pages: DataFrame) -> DataFrame:
    """One row per video id; the copy with the greatest fetched_at wins, then the
    greater (run_id, batch_no, position). A non-integer counter fails the job."""
    items = detail_items(detail_pages)
    order = F.struct("fetched_at", "run_id", "batch_no", "item_pos")
    winner = F.max_by(F.struct("run_id", "fetched_at", *DETAIL_VALUES), order)
    return (items.groupBy("video_id").agg(winner.alias("_w"))
                 .select("video_id", *[F.col(f"_w.{c}").alias(c) for c in ["run_id", "fetched_at"] + DETAIL_VALUES]))


def read_channel_items(channel_pages: DataFrame, repeats: bool = False) -> DataFrame:
    """One row per channel item of every non-null body, values as sent (strings).

    With ``repeats``, pages that landed twice give their items twice; that saves a shuffle of the bodies.
    """
    pages = channel_pages.where(F.col("body").isNotNull())
    if not repeats:
        pages = pages.dropDuplicates(["run_id", "batch_no", "fetched_at"])
    items = explode_items(pages, ["run_id", "batch_no", "fetched_at"])
    i = F.from_json("item_json", CHANNEL_ITEM).alias("_i")
    return items.select("run_id", "batch_no", "item_pos", "fetched_at", i).select(
        "run_id", "batch_no", "item_pos", "fetched_at",
        F.col("_i.id").alias("channel_id"),
        F.col("_i.snippet.title").alias("title"),
        F.col("_i.snippet.description").alias("description"),
        F.col("_i.snippet.publishedAt").alias("published_at"),
        F.col("_i.snippet.country").alias("country"),
        F.col("_i.statistics.viewCount").alias("view_count"),
        F.col("_i.statistics.subscriberCount").alias("subscriber_count"),
        F.col("_i.statistics.videoCount").alias("video_count"),
    )
