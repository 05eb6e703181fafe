"""Global ranking without moving every row into one task.

A window with no partition key puts the whole table in a single task. Here
rows are range-partitioned and sorted on the order instead, each row takes its
partition id and position inside the partition, and the rows are checkpointed
so those ids are fixed data. Per-partition counts (one row per partition) give
each partition's offset, and rank = offset + position + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmart.session import work_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N by ``order``, which must be a total order (ties broken by a key)."""
    work_root(df.sparkSession)  # make sure a checkpoint folder is configured
    # Without a fixed count, adaptive execution may merge neighbouring ranges,
    # which keeps partitions in order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ordered = (ranged.sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per partition: a proven bound for the broadcast
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return ranked.withColumn(rank_col, F.col("_offset") + local + 1).drop("_pid", "_mono", "_offset")


def exact_medians(df: DataFrame, key: str, value: str, tie: str, median_col: str = "median") -> DataFrame:
    """The exact median of ``value`` for each ``key`` (not null), the mean of the middle two for an even number.

    All rows are numbered by key and value over range partitions, so that a key with
    a large share of them is spread over many tasks. The middle rows are then looked
    up by number. ``tie`` tells rows with equal values apart; null values don't count.
    """
    rows = df.select(key, value, tie).where(F.col(key).isNotNull() & F.col(value).isNotNull())
    ranked = global_rank(rows, [F.col(c).asc() for c in (key, value, tie)], "_rank")
    spans = ranked.groupBy(key).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    first, n = F.col("_first"), F.col("_n")
    middle = spans.select(key, F.explode(F.array(first + F.floor((n - 1) / 2), first + F.floor(n / 2))).alias("_rank"))
    return (middle.join(ranked.select("_rank", value), "_rank")
            .groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(median_col)))


# Largest k whose top-k list is broadcast to look up attributes for it.
TOP_K_BROADCAST_LIMIT = 100_000


def maybe_broadcast(df: DataFrame, rows_bound: int) -> DataFrame:
    """Hint a broadcast for ``df`` when its row count is known to be at most the limit."""
    return F.broadcast(df) if rows_bound <= TOP_K_BROADCAST_LIMIT else df


def top_k_rank(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    ``orderBy().limit(k)`` plans as a per-task top-k followed by a merge of at
    most k rows per task, so the final window sees at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
