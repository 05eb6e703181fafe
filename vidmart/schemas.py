"""Declared schemas of the stored tables, staged batches and landed JSON bodies."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

# Stored video table: one row per video id, first write wins.
RAW_VIDEOS = _fields(
    ("load_ts", T), ("video_id", S), ("channel_id", S), ("published_at", T), ("title", S),
    ("view_count", L), ("like_count", L), ("raw_payload", S), ("comment_count", L),
    ("dislike_count", L), ("favorite_count", L), ("duration_raw", S), ("has_caption", B),
    ("topic_categories", S), ("category_id", S),
)
RAW_VIDEO_COLUMNS = RAW_VIDEOS.fieldNames()
VIDEO_COUNTERS = ["view_count", "like_count", "comment_count", "dislike_count", "favorite_count"]

# Stored channel table: one row per channel id, newer load_ts wins.
RAW_CHANNELS = _fields(
    ("channel_id", S), ("channel_name", S), ("description", S), ("published_at", T),
    ("country", S), ("view_count", L), ("subscriber_count", L), ("video_count", L), ("load_ts", T),
)
RAW_CHANNEL_COLUMNS = RAW_CHANNELS.fieldNames()
CHANNEL_COUNTERS = ["view_count", "subscriber_count", "video_count"]

# What kept a search hit from being stored: a counter of its details that is no integer.
LOAD_REJECTS = _fields(("run_id", S), ("page_no", I), ("item_pos", I), ("counter", S), ("video_id", S), ("value", S))

# Rejected channel items with their values as sent.
CHANNEL_REJECTS = _fields(
    ("run_id", S), ("batch_no", I), ("item_pos", I), ("load_ts", T), ("reason", S), ("channel_id", S), ("title", S),
    ("view_count", S), ("subscriber_count", S), ("video_count", S),
)

# Category list as delivered (CSV or table).
CATEGORY_LIST = _fields(
    ("category_id", I), ("category_name", S), ("category_group", S), ("is_active", S), ("priority", I),
)

# Landed responses: one row per fetch; a failed fetch has a null body.
SEARCH_PAGES = _fields(("run_id", S), ("page_no", I), ("fetched_at", T), ("body", S))
DETAIL_PAGES = _fields(("run_id", S), ("batch_no", I), ("fetched_at", T), ("requested_ids", S), ("body", S))
CHANNEL_PAGES = DETAIL_PAGES

# Staged enriched videos awaiting insert-if-new (published_at still ISO 8601 text).
VIDEO_BATCH = _fields(
    ("run_id", S), ("page_no", I), ("item_pos", I), ("load_ts", T), ("video_id", S),
    ("channel_id", S), ("published_at", S), ("title", S), ("view_count", L), ("like_count", L),
    ("comment_count", L), ("dislike_count", L), ("favorite_count", L), ("duration_raw", S),
    ("has_caption", B), ("topic_categories", S), ("category_id", S), ("raw_payload", S),
)

# Staged normalized channels awaiting upsert (published_at still ISO 8601 text).
CHANNEL_BATCH = _fields(
    ("channel_id", S), ("channel_name", S), ("description", S), ("published_at", S),
    ("country", S), ("view_count", L), ("subscriber_count", L), ("video_count", L), ("load_ts", T),
)

TABLES = {
    "raw_videos": RAW_VIDEOS,
    "raw_channels": RAW_CHANNELS,
    "category_list": CATEGORY_LIST,
    "search_pages": SEARCH_PAGES,
    "detail_pages": DETAIL_PAGES,
    "channel_pages": CHANNEL_PAGES,
    "video_batch": VIDEO_BATCH,
    "channel_batch": CHANNEL_BATCH,
}

# JSON bodies. Leaves are read as strings: a JSON string keeps its text and any
# other JSON value (number, boolean, object) is kept as its JSON text.
SEARCH_ITEM = StructType([
    StructField("id", _fields(("videoId", S)), True),
    StructField("snippet", _fields(("publishedAt", S), ("channelId", S), ("title", S)), True),
])
# items are kept as raw JSON text too, so the whole item can be stored as raw_payload.
SEARCH_BODY = _fields(("nextPageToken", S), ("items", ArrayType(S)))

DETAIL_ITEM = StructType([
    StructField("id", S, True),
    StructField("snippet", _fields(("categoryId", S), ("publishedAt", S), ("title", S)), True),
    StructField("statistics", _fields(
        ("viewCount", S), ("likeCount", S), ("commentCount", S), ("dislikeCount", S),
        ("favoriteCount", S)), True),
    StructField("contentDetails", _fields(("duration", S), ("caption", S)), True),
    StructField("topicDetails", StructType([
        StructField("topicCategories", ArrayType(S), True)]), True),
])
DETAIL_BODY = StructType([StructField("items", ArrayType(DETAIL_ITEM), True)])

CHANNEL_ITEM = StructType([
    StructField("id", S, True),
    StructField("snippet", _fields(
        ("title", S), ("description", S), ("publishedAt", S), ("country", S)), True),
    StructField("statistics", _fields(
        ("viewCount", S), ("subscriberCount", S), ("videoCount", S)), True),
])
CHANNEL_BODY = StructType([StructField("items", ArrayType(CHANNEL_ITEM), True)])
