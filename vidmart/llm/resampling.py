"""Importance resampling: draw documents that look like a target, by hashed word features.

Every run of one or two words falls into one of ``buckets`` buckets. How much more
often the target uses a bucket than the documents do is the bucket's gain, and a
document's weight is the mean gain of its features. Noise drawn from the document's
id is added to the weight, so that the highest scores are a random draw in which a
document's chance grows with its weight.

The lowest score drawn is found without sorting all documents: random rows serve as
pivots, one pass counts how many rows lie before, at and after each, and the search
goes on between the two pivots around the wanted place. Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidmart.llm.common import stored, text_slices
from vidmart.llm.decontaminate import words_of
from vidmart.operators.ranking import global_rank

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
MIN_WORDS = 20
PERCENT = 25
SEED = 7
#: Rows that serve as pivots in one pass.
PIVOTS = 64


def feature_buckets(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every word and of every two neighbouring words with a space between."""
    single = list(map(crc32, words))
    double = map(crc32, [b" " + w for w in words[1:]], single)  # goes on from the first word's checksum
    return np.fromiter((*single, *double), np.int64, max(2 * len(words) - 1, 0)) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            for text in batch.column(0).to_pylist():
                total += np.bincount(feature_buckets(words_of(text), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    partial = texts.select(F.col(text_col).alias("text")).mapInArrow(tally, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share of each bucket to the source's, in thousandths, one added to each count."""
    all_source, all_target = float(source.sum() + source.size), float(target.sum() + target.size)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def kth_key(rows: DataFrame, k: int, keys: list[str], pivots: int = PIVOTS) -> tuple | None:
    """The ``k``-th smallest (from 1) of the rows' composite keys, which must differ; None if there are fewer.

    Each pass keeps what lies between two neighbouring pivots, about one row in
    ``pivots``, so all passes together read little more than the first.
    """
    fields = [rows.schema[key] for key in keys]

    def literal(values: tuple) -> Column:
        return F.struct(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, fields)))

    if k < 1:
        return None
    rows, key = rows.select(*keys), F.struct(*keys)
    for turn in count():
        chosen = [tuple(r) for r in rows.orderBy(F.xxhash64(F.lit(turn), keys[-1])).limit(pivots).sort(*keys).collect()]
        if not chosen:
            return None
        at = F.array(*map(literal, chosen))
        # even: between two pivots; odd: on one
        cell = F.size(F.filter(at, lambda p: p < key)) + F.size(F.filter(at, lambda p: p <= key))
        counts = dict(rows.groupBy(cell.alias("cell")).count().collect())
        for number in range(2 * len(chosen) + 1):
            if k <= counts.get(number, 0):
                break
            k -= counts.get(number, 0)
        else:
            return None
        if number % 2:
            return chosen[number // 2]
        rows = stored(rows.where(cell == number), "selection")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             buckets: int = BUCKETS) -> DataFrame:
    """Per row its id, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if not drawn).

    Drawn are the ``percent`` of the documents of ``min_words`` words or more that
    have the highest scores, ties by smaller id (a null id is the smallest), then in
    the order in which the rows were read. Null and empty texts have no features and
    weight 0. Repeated rows count and are ranked each. A text is processed whole,
    however long. Other columns, whatever their names, are not read. Without documents
    the result is empty; without a target all that counts is how rare a document's
    features are.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                own = feature_buckets(words_of(text), buckets)
                found.append((own.size, int(gains[own].sum()) // own.size if own.size else 0))
            n, weight = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(weight, pa.int64())],
                                             names=["id", "n_features", "weight"])

    schema = T.StructType([source.schema[0], *(T.StructField(n, T.LongType()) for n in ("n_features", "weight"))])
    score = F.col("weight") + _noise("id", seed)
    scored = stored(source.mapInArrow(weigh, schema).select(
        "*", score.alias("score"), (-score).alias("below"), F.monotonically_increasing_id().alias("row")), "scores")

    keys = ["below", "id", "row"]
    able = scored.where(F.col("n_features") >= 2 * min_words - 1)
    last = kth_key(able, able.count() * percent // 100, keys)
    result = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if last is None:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    bound = F.struct(*(F.lit(v).cast(scored.schema[k].dataType).alias(k) for v, k in zip(last, keys)))
    drawn = (F.col("n_features") >= 2 * min_words - 1) & (F.struct(*keys) <= bound)
    ranked = global_rank(scored.where(drawn), [F.col("below").asc(), F.col("id").asc_nulls_first(), F.col("row").asc()])
    rest = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(*result, F.col("rank").cast("long").alias("rank"))
