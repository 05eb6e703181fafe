"""Removal of repeated line runs with a suffix array over line numbers, sorted by prefix doubling.

Lines that occur once end every repeated run and drop out first. The others get
their rank in the order of all distinct lines. Each round then ranks the runs of
twice as many lines by the ranks of their two halves; runs that occur once drop
out again, until none is left. So runs of any length are found.

Suffixes that share their first lines form an interval of the suffix array. The
second half walks down these intervals, from the longest blocks to single lines:
suffixes of one interval that go on with the same block form a longer one. The
first place of each longer interval also stays in the shorter one and stands there
for all the others, so no interval is compared pair by pair, and the rows at most
double. In the end each place knows the longest run that it shares with an earlier
place. Those that no other one contains are the maximal repeated runs. The first
copy in the corpus stays, and the lines of all later copies go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from vidmart.llm.common import stored, text_slices

#: Words a repeated run has at least. More than one spares short lines that recur by chance ("And then.").
MIN_WORDS = 1
_PLACE = ["doc", "nth"]


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines that hold a word.

    ``doc`` (id and hash of the text), ``nth`` of these lines, ``line`` number, ``until`` (the last blank line
    behind it), the words of the text ``before`` it and up to its ``end``, and its hash in two halves.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         F.col(text_col).alias("text"))
    schema = T.StructType([*source.schema.fields[:2],
                           *(T.StructField(n, T.IntegerType()) for n in ("nth", "line", "until")),
                           *(T.StructField(n, T.LongType()) for n in ("before", "end", "low", "high"))])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owner, nth, line, until, before, end, digests = [], [], [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                lines = (text or "").encode("utf-8", "replace").split(b"\n")
                counts = [len(content.split()) for content in lines]
                own = [i for i, n in enumerate(counts) if n]
                if own:
                    until += [i - 1 for i in own[1:]] + [len(lines) - 1]
                owner += [k] * len(own)
                nth += range(len(own))
                line += own
                total = [0, *accumulate(counts[i] for i in own)]
                before += total[:-1]
                end += total[1:]
                digests += [xxh3_128_digest(lines[i]) for i in own]
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            at = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at),
                 *(pa.array(c, pa.int32()) for c in (nth, line, until)), pa.array(before, pa.int64()), pa.array(end, pa.int64()),
                 pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], names=schema.names)

    # a struct, so that a null id is equal to itself
    return source.mapInArrow(split, schema).select(F.struct("id", "text_hash").alias("doc"), *schema.names[2:])


def _order(runs: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """``keys`` that occur more than once, with their ``rank`` in the order of these keys."""
    repeated = runs.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys)
    ordered = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # numbers rise through the sorted partitions; they are written once, so they never change
    return stored(ordered.withColumn(rank, F.monotonically_increasing_id()), "line-ranks")


def _or_apart(rank: Column) -> Column:
    """A rank, or where there is none a number that matches nothing and spreads these rows over the tasks."""
    return F.coalesce(rank, -1 - F.shiftrightunsigned(F.xxhash64(*_PLACE), 1))


def _doubled(suffixes: DataFrame) -> list[DataFrame]:
    """For each k the places of repeated runs of 2^k lines with their ``rank``, and ``longer``, that of 2^(k+1) lines."""
    levels, current = [], suffixes.select(*_PLACE, "rank")
    while not (levels and current.isEmpty()):
        half = 1 << len(levels)
        ahead = Window.partitionBy("doc").orderBy("nth").rangeBetween(half, half)
        pairs = current.select(*_PLACE, "rank", F.first("rank").over(ahead).alias("right"))
        order = _order(pairs.where("right is not null"), ["rank", "right"], "longer")
        pairs = pairs.withColumn("right", _or_apart(F.col("right")))
        levels.append(stored(pairs.join(order, ["rank", "right"], "left").select(*_PLACE, "rank", "longer"), "runs"))
        current = levels[-1].where("longer is not null").select(*_PLACE, F.col("longer").alias("rank"))
    return levels


def _longest_earlier(levels: list[DataFrame]) -> DataFrame:
    """For each place that shares lines with an earlier one, the ``length`` of the longest run they share.

    A row is a place in an ``interval`` of suffixes that share ``length`` lines. ``source`` marks
    rows of an interval's first place, which only stand for earlier copies.
    """
    rows = None
    for k in reversed(range(len(levels))):
        ranks = levels[k].select(*_PLACE, "rank")
        # places without a longer repeated run come in here
        members = levels[k].where("longer is null").select(
            *_PLACE, F.lit(0).alias("length"), F.lit(-1).cast("long").alias("interval"), F.lit(False).alias("source"), "rank")
        if rows is not None:
            here = rows.withColumn("at", F.col("nth") + F.col("length"))
            members = members.unionByName(here.join(ranks.withColumnRenamed("nth", "at"), ["doc", "at"], "left").drop("at"))
        members = stored(members, "interval-members")
        longer = members.where("rank is not null").groupBy("interval", "rank").agg(
            F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        longer = stored(longer.withColumn("inner", F.monotonically_increasing_id()), "intervals")
        is_first = F.struct(*_PLACE) == F.col("first")
        stays = F.struct("length", "interval", "source")
        goes_on = F.struct((F.col("length") + (1 << k)).alias("length"),
                           # numbers of different rounds stay apart
                           (F.col("inner") * len(levels) + k).alias("interval"), is_first.alias("source"))
        joined = members.withColumn("rank", _or_apart(F.col("rank"))).join(longer, ["interval", "rank"], "left")
        rows = stored(joined.select(*_PLACE, F.inline(
            F.when(F.col("first").isNull(), F.array(stays)).when(is_first, F.array(stays, goes_on))
            .otherwise(F.array(goes_on)))), "interval-rows")
    return rows.where("not source and length > 0").select(*_PLACE, "length")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal runs of lines that stand earlier in the corpus too: ``id``, ``text_hash`` and ``runs`` by document.

    A run has its ``first`` and ``last`` line, blank ones behind it included, and its number of ``words``.
    """
    lines = stored(_lines(docs, id_col, text_col), "lines")
    # repeated rows count once
    suffixes = stored(lines.join(_order(lines, ["low", "high"], "rank"), ["low", "high"]).drop("low", "high")
                      .dropDuplicates(_PLACE), "suffixes")
    so_far = Window.partitionBy("doc").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    runs = (_longest_earlier(_doubled(suffixes)).withColumn("last", F.col("nth") + F.col("length") - 1)
            .withColumn("reached", F.max("last").over(so_far)).where("reached is null or last > reached"))
    begins = suffixes.select(*_PLACE, "line", "before")
    ends = suffixes.select("doc", F.col("nth").alias("last"), "until", "end")
    run = F.struct(F.col("line").alias("first"), F.col("until").alias("last"), (F.col("end") - F.col("before")).alias("words"))
    return (runs.join(begins, _PLACE).join(ends, ["doc", "last"]).where(F.col("end") - F.col("before") >= min_words)
            .groupBy("doc").agg(F.sort_array(F.collect_list(run)).alias("runs")).select("doc.*", "runs"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the lines of later copies of repeated runs, and ``lines_removed`` for each row.

    Places are ordered by id, then line, so the copy under the smallest id
    stays. A repeated run may cover several documents' worth of copies or lie
    twice in one text. Lines are compared as they are; blank ones behind a
    removed line go with it. Null texts stay null, and texts without a repeated
    run stay as they are. Rows equal in id and text count as one document, which
    ``simhash.keep_one_of_each`` reduces to one row. Texts are compared whole. Other
    columns are kept, but for one named ``lines_removed``.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("runs").alias("__runs"))
    docs = docs.drop("lines_removed")
    joined = docs.join(runs, docs[id_col].eqNullSafe(F.col("__id"))
                       & (F.xxhash64(docs[text_col]) == F.col("__hash")), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("__runs", lambda r: (r["first"] <= i) & (i <= r["last"])))
    removed = F.col("__runs").isNotNull()
    text = F.when(removed, F.array_join(kept, "\n")).otherwise(F.col(text_col))
    count = F.when(removed, F.size(lines) - F.size(kept)).otherwise(0).cast("long")
    return joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns),
                         count.alias("lines_removed"))
