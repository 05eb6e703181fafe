"""Topic URL arrays: raw JSON elements and distinct hosts.

The topic list is a JSON array of URLs. ``topic_categories_raw`` keeps each
element as its JSON text (quotes kept); ``topic_domains`` keeps the distinct
URL hosts in first-seen order, case kept, with ``''`` for an element whose URL
has no host or does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where each topic source keeps its array: a whole-column JSON array, or the
# topicCategories field at the top of the stored search item.
TOPIC_PATHS = {"topic_categories": "$", "raw_payload": "$.topicCategories"}


def topic_elements(json_text: Column, path: str = "$") -> Column:
    """The array at ``path`` as variants; empty when null, unparsable or not an array."""
    arr = F.try_variant_get(F.try_parse_json(json_text), path, "array<variant>")
    return F.coalesce(arr, F.array().cast("array<variant>"))


def raw_elements(elements: Column) -> Column:
    return F.transform(elements, lambda x: F.to_json(x))


def element_hosts(elements: Column) -> Column:
    hosts = F.transform(
        elements,
        lambda x: F.coalesce(F.try_parse_url(F.try_variant_get(x, "$", "string"), F.lit("HOST")), F.lit("")))
    return F.array_distinct(hosts)


def with_topic_columns(df: DataFrame, topic_source: str = "topic_categories") -> DataFrame:
    """Add topic_categories_raw and topic_domains, parsing the source JSON once."""
    if topic_source not in TOPIC_PATHS:
        raise ValueError(f"unknown topic_source {topic_source!r}; use one of {sorted(TOPIC_PATHS)}")
    tmp = "__topic_elements"
    out = df.withColumn(tmp, topic_elements(F.col(topic_source), TOPIC_PATHS[topic_source]))
    return (out.withColumn("topic_categories_raw", raw_elements(F.col(tmp)))
               .withColumn("topic_domains", element_hosts(F.col(tmp)))
               .drop(tmp))
