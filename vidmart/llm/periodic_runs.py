"""Periodic runs of words: stretches in which the same words come again and again.

A text is read word by word. Whenever a block of 2^k words is complete, a catcher
for it is set up that waits for the same words at a distance of 2^k to 2^(k+1) - 1.
Each appended word ends one stretch of every such length, whose hash is compared with
the catchers that are waiting. A hit means a square, two equal stretches side by side;
hits of neighbouring blocks at one distance merge into a run, which is then extended
word by word to both sides.

A word's comparisons depend on earlier words only, so numpy makes those of all words
of a slice together, one block length after the other. All documents of a slice stand
in one array, with a word of its own behind each, which ends every run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidmart.llm.common import text_slices

#: A run has this many words at least, and its period this many times.
MIN_WORDS = 6
MIN_REPEATS = 4
#: Bytes of text whose words a task compares together (a longer text is handled alone).
SLICE_BYTES = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _caught(hashes: np.ndarray, block: int, reach: np.ndarray) -> np.ndarray:
    """Places whose ``block`` words equal those that the waiting catcher of the place has.

    Hits inside a run found before, with a shorter period, are left out: they are
    multiples of that period.
    """
    later = hashes[block:]
    hits = np.flatnonzero(later == np.repeat(hashes[::block], block)[:later.size]) + block
    return hits[hits + block > reach[(hits // block - 1) * block]]


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs in an array of word numbers, by start, then period.

    No stretch between words that occur once is longer than ``longest``. ``min_repeats`` is at least 4.
    """
    levels = [_mixed(words.astype(np.uint64) + np.uint64(1))]
    reach = np.zeros(words.size + 1, np.int64)  # the farthest end of the runs that begin up to here
    found = [np.zeros((3, 0), np.int64)]
    while min_repeats * (block := 1 << (len(levels) - 1)) <= longest:
        hits = _caught(levels[-1], block, reach)
        if hits.size > 1:  # a run long enough has two neighbouring blocks, hit at the same distance
            hits = hits[np.lexsort((hits, hits % block))]
            first = np.append(True, np.diff(hits) != block)
            begin, end = hits[first], hits[np.append(first[1:], True)] + block
            begin, end = begin[end - begin > block], end[end - begin > block]
            period = begin - (begin // block - 1) * block
            for k in range(len(levels) - 2, -1, -1):  # less than a block is missing on either side
                same, step = levels[k], 1 << k
                at = begin - step
                back = (at >= period) & (same[np.maximum(at, 0)] == same[np.maximum(at - period, 0)])
                begin = np.where(back, at, begin)
                ahead = (end + step <= words.size) & (
                    same[np.minimum(end, same.size - 1)] == same[np.minimum(end, same.size - 1) - period])
                end = np.where(ahead, end + step, end)
            start, length = begin - period, end - begin + period
            long_enough = (length >= min_words) & (length >= min_repeats * period)
            new = np.stack([start, length, period])[:, long_enough]
            if new.size:
                found.append(new)
                np.maximum.at(reach, new[0], new[0] + new[1])
                reach = np.maximum.accumulate(reach)
        last = levels[-1]
        if last.size <= block:
            break
        levels.append(_mixed(last[:-block] * np.uint64(0x9E3779B97F4A7C15) + last[block:]))
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs_of_texts(texts: list[str | None], min_words: int, min_repeats: int) -> list[tuple[str | None, list[dict]]]:
    """Each text without the repeats, and its runs."""
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    number = defaultdict(count().__next__)
    begins = np.cumsum([0, *(len(words) + 1 for words in split)])
    numbers = np.empty(begins[-1], np.int64)
    for words, begin in zip(split, begins.tolist()):
        numbers[begin:begin + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    numbers[begins[1:] - 1] = -2 - np.arange(len(texts))
    start, length, period = find_runs(numbers, max(map(len, split), default=0), min_words, min_repeats)
    edges = np.searchsorted(start, begins)
    result = []
    for k, text in enumerate(texts):
        own = slice(edges[k], edges[k + 1])
        runs = [{"start": s - int(begins[k]), "length": n, "period": p}
                for s, n, p in zip(start[own].tolist(), length[own].tolist(), period[own].tolist())]
        if runs:
            kept, done = [], 0
            for begin, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in runs):
                kept += split[k][done:begin]
                done = max(done, end)
            text = b" ".join(kept + split[k][done:]).decode("utf-8", "replace")
        result.append((text, runs))
    return result


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per row its id, ``runs`` (first word from 0, words and smallest period of each) and the ``collapsed`` text.

    A run can't be extended by a neighbouring word. The collapsed text has the words
    outside runs and each run's first period, with a space between; a text without
    runs stays as it is, a null one null. Words stand between white space; null, empty
    and blank texts have none. Repeated rows come back repeated. A text is compared as
    a whole, however long. Other columns, whatever their names, are not read.
    """
    if min_repeats < 4:
        raise ValueError("runs of fewer than 4 repeats can lie between the blocks that are compared")
    source = docs.select(F.col(id_col), F.col(text_col).alias("__text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in RUNS.elementType.names]))
        for batch in text_slices(batches, "__text", SLICE_BYTES):
            texts, runs = zip(*_runs_of_texts(batch.column(1).to_pylist(), min_words, min_repeats))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, kind), pa.array(texts, pa.string())],
                                             names=[id_col, "runs", "collapsed"])

    return source.mapInArrow(search, T.StructType([
        source.schema[0], T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
