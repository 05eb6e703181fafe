"""Deal documents into shards of nearly equal bytes, with equal texts together.

The shards are planned by differencing: every part starts as a partition of its own
with one shard filled. The two partial partitions with the largest spread are joined,
the fullest shard of one with the emptiest of the other, until one is left.

Each group of equal texts is one part, as long as it holds a fair share of the bytes.
Smaller groups share parts, dealt by the hash of their text. So the plan never has
more than twice ``PARTS`` parts, however many documents there are, and its parts stay
small beside a shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vidmart.llm.common import stored

SHARDS = 8
#: Groups with less than this fraction of all bytes share parts, of which there are as many at most.
PARTS = 10_000


def difference(sizes: Sequence[int], shards: int = SHARDS) -> list[int]:
    """The shard of each part, planned by joining the partial partitions with the largest spread."""
    # spread, number, then size and parts of each shard, ascending; joined parts are pairs
    heap = [(-size, number, [(0, None)] * (shards - 1) + [(size, number)]) for number, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, number, one = heapq.heappop(heap)
        other = heap[0][2]
        joined = sorted(((a + b, (x, y)) for (a, x), (b, y) in zip(one, reversed(other))), key=lambda s: s[0])
        heapq.heapreplace(heap, (joined[0][0] - joined[-1][0], number, joined))
    chosen = [0] * len(sizes)
    for shard, (_, parts) in enumerate(heap[0][2] if heap else []):
        left = [parts]
        while left:
            part = left.pop()
            if isinstance(part, tuple):
                left.extend(part)
            elif part is not None:
                chosen[part] = shard
    return chosen


def text_bytes(text_col: str = "text") -> Column:
    """What a row takes in a shard: the UTF-8 bytes of its text and one to end it."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")


def with_shards(docs: DataFrame, shards: int = SHARDS, text_col: str = "text", parts: int = PARTS) -> DataFrame:
    """``docs`` with the ``shard`` (from 0) of each row; rows stay where they are.

    Equal texts share a shard, a null text that of the empty ones. A column of
    ``docs`` named ``shard`` is replaced, all others are kept.
    """
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    groups = stored(docs.groupBy(text.alias("text")).agg(F.sum(text_bytes(text_col)).alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * parts >= total
    members = groups.groupBy(alone.alias("alone"), F.when(alone, F.col("text")).otherwise(F.pmod("text", F.lit(parts)))
                             .alias("part")).agg(F.sum("size").alias("size"))
    rows = members.sort("alone", "part").collect()  # at most 2 * parts
    chosen = difference([r["size"] for r in rows], shards)
    plan = docs.sparkSession.createDataFrame(
        [(r["alone"], r["part"], shard) for r, shard in zip(rows, chosen)], "alone boolean, part long, shard int")
    own = plan.where("alone").select(F.col("part").alias("__text"), F.col("shard").alias("__own"))
    shared = plan.where("not alone").select(F.col("part").alias("__part"), F.col("shard").alias("__shared"))
    dealt = docs.drop("shard")
    return (
        dealt.withColumn("__hash", text)
        .join(F.broadcast(own), F.col("__hash") == F.col("__text"), "left")
        .join(F.broadcast(shared), F.pmod("__hash", F.lit(parts)) == F.col("__part"), "left")
        .select(*dealt.columns, F.coalesce("__own", "__shared").alias("shard"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, text_col: str = "text") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=...`` for each shard that has rows.

    Null and empty texts, repeated rows and texts of any length are dealt like all
    others. One text that holds more than a shard's share of the bytes fills a shard
    alone. Without rows an empty table is written.
    """
    with_shards(docs, shards, text_col).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of written shards with ``shard`` and ``slot``, the row's place there from 0 without gaps.

    ``schema`` is that of the documents. A shard's files follow each other by name.
    """
    fields = [f for f in schema if f.name not in ("shard", "slot")]
    rows = spark.read.schema(StructType([*fields, StructField("shard", IntegerType())])).parquet(path).select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    earlier = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each file, written so that its size is known where it is joined
    files = stored(rows.groupBy("shard", "__file").agg(F.count("*").alias("n")).select(
        F.col("__file").alias("__name"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before")), "shard-files")
    return rows.join(files, F.col("__file") == F.col("__name")).select(
        *(f.name for f in fields), "shard", (F.col("__before") + F.col("__row")).alias("slot"))
