"""Category dimension attributes derived from the category list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group display priority; any other group gets OTHER_GROUP_PRIORITY.
GROUP_PRIORITY = {
    "Entertainment": 1,
    "Sports & Gaming": 2,
    "Education & News": 3,
    "Lifestyle": 4,
    "Content Creation": 5,
}
OTHER_GROUP_PRIORITY = 6

MAINSTREAM_GROUPS = ["Entertainment", "Sports & Gaming"]

TOP_CATEGORY_IDS = [10, 17, 20, 23, 24]

# Short display names by category id; other ids use their category name.
SHORT_NAMES = {10: "Music", 20: "Gaming", 17: "Sports", 23: "Comedy", 24: "Entertainment"}

SHORT_NAME_MAX_BYTES = 20


def flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def group_priority(group: Column) -> Column:
    expr = None
    for name, prio in GROUP_PRIORITY.items():
        expr = F.when(group == name, F.lit(prio)) if expr is None else expr.when(group == name, F.lit(prio))
    return expr.otherwise(F.lit(OTHER_GROUP_PRIORITY))


def short_name(category_id: Column, name: Column) -> Column:
    expr = None
    for cid, short in SHORT_NAMES.items():
        expr = (F.when(category_id == cid, F.lit(short)) if expr is None
                else expr.when(category_id == cid, F.lit(short)))
    return expr.otherwise(name)


def primary_topic(name: Column) -> Column:
    return F.substring_index(name, "/", 1)


def is_short_name(name: Column) -> Column:
    return flag(F.octet_length(name) < SHORT_NAME_MAX_BYTES)
