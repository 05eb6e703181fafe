"""Benchmark decontamination with suffix arrays over the training texts.

Every task builds a suffix array over the words of its shard of documents. Each
suffix of every benchmark item is looked up in it by binary search, which gives
the places where training text repeats the item word for word. Documents with
such a place can then be removed.

A word that occurs in no benchmark item ends every match, so the array covers
only the stretches between such words that are long enough to hold one.
Suffixes need to be in order only as deep as a window is long.

The benchmark is handed to the tasks in blocks of at most ``block_bytes`` of
text (one longer item is a block of its own), one pass for each block, so what
is broadcast stays bounded whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidmart.llm.common import stored, text_slices

#: A match is this many consecutive words; a shorter item matches as a whole.
WINDOW = 10
BLOCK_BYTES = 16 << 20

MATCHES = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_start", T.LongType()),
]))

#: Lower-cases A-Z; every other ASCII character but digits and a-z separates words.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class BenchmarkBlock:
    """Benchmark items as numbers, with the windows to look up."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids: list[str | None] = []
        tokens, owners, starts, lengths = [0], [], [], []
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            length, begin = min(window, len(words)), len(tokens)
            tokens += [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            tokens.append(0)
            places = range(begin, begin + len(words) - length + 1)
            starts += places
            lengths += repeat(length, len(places))
            owners += repeat(len(self.item_ids), len(places))
            self.item_ids.append(item_id)
        self.tokens = np.array(tokens, np.int32)
        self.starts, self.lengths = np.array(starts, np.int64), np.array(lengths, np.int64)
        self.owners = np.array(owners, np.int64)
        self.item_begins = np.full(len(self.item_ids), len(tokens), np.int64)
        np.minimum.at(self.item_begins, self.owners, self.starts)


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``tokens`` in the order of their suffixes' first ``depth`` tokens, by prefix doubling."""
    rank, step = tokens.astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        _, rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + after, return_inverse=True)
        step *= 2
    return np.argsort(rank, kind="stable")


def _bound(tokens: np.ndarray, array: np.ndarray, block: BenchmarkBlock, after_equal: bool) -> np.ndarray:
    """For every benchmark window: how many suffixes come before it (or up to it, with ``after_equal``)."""
    low = np.zeros(len(block.starts), np.int64)
    high = np.full(len(block.starts), len(array), np.int64)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        place, order, undecided = array[middle], np.zeros(open_.size, np.int8), np.arange(open_.size)
        for k in range(int(block.lengths.max())):
            undecided = undecided[k < block.lengths[open_[undecided]]]
            if not undecided.size:
                break
            diff = tokens[place[undecided] + k] - block.tokens[block.starts[open_[undecided]] + k]
            order[undecided] = np.sign(diff)
            undecided = undecided[diff == 0]
        right = (order < 0) | ((order == 0) & after_equal)
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    sizes = ends - begins
    return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _left_maximal(tokens: np.ndarray, array: np.ndarray, block: BenchmarkBlock, first: np.ndarray,
                  last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and benchmark windows that match there, but not with the word before as well.

    Equal windows share one list of places, sorted by the word before. Those with the
    window's own word before are skipped, not listed, as a repeated word has very many.
    """
    words, found = int(max(tokens.max(initial=0), block.tokens.max(initial=0))) + 1, [np.zeros((2, 0), np.int64)]
    for length in np.unique(block.lengths):
        own = np.flatnonzero((block.lengths == length) & (last > first))
        begins, one, group = np.unique(first[own], return_index=True, return_inverse=True)
        ends = last[own[one]]
        places = array[_ranges(begins, ends)]
        key = np.repeat(np.arange(begins.size), ends - begins) * words + np.where(places > 0, tokens[places - 1], 0)
        order = np.argsort(key, kind="stable")
        places, key = places[order], key[order]
        before = block.tokens[block.starts[own] - 1]
        left = np.searchsorted(key, group * words + before)
        right = np.where(before > 0, np.searchsorted(key, group * words + before, "right"), left)
        low = np.concatenate((np.searchsorted(key, group * words), right))
        high = np.concatenate((left, np.searchsorted(key, (group + 1) * words)))
        found.append(np.stack((places[_ranges(low, high)], np.repeat(np.concatenate((own, own)), high - low))))
    here, which = np.concatenate(found, axis=1)
    return here, which


def longest_matches(tokens: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal matches between a shard and the benchmark: shard place, benchmark place, length.

    ``tokens`` holds benchmark word numbers, 0 for any other word and between documents.
    """
    none = (np.zeros(0, np.int64),) * 3
    if not block.starts.size:
        return none
    edges = np.flatnonzero(np.diff(np.concatenate(([False], tokens > 0, [False])).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    long_enough = ends - begins >= block.lengths.min()
    begins, sizes = begins[long_enough], (ends - begins)[long_enough] + 1  # with the 0 behind each stretch
    if not begins.size:
        return none
    moved = np.cumsum(sizes) - sizes
    places = np.repeat(begins - moved, sizes) + np.arange(sizes.sum())
    deepest = int(block.lengths.max())
    own = np.concatenate((np.append(tokens, 0)[places], np.zeros(deepest, np.int32)))
    array = suffix_array(own[:places.size], deepest)
    first, last = _bound(own, array, block, False), _bound(own, array, block, True)
    here, which = _left_maximal(own, array, block, first, last)
    there, length = block.starts[which], block.lengths[which]
    growing = np.arange(here.size)
    while growing.size:
        a, b = own[here[growing] + length[growing]], block.tokens[there[growing] + length[growing]]
        growing = growing[(a == b) & (a > 0)]
        length[growing] += 1
    return places[here], there, length


def _search(block: BenchmarkBlock, texts: list[str | None]) -> tuple[list[int], list[list[tuple]]]:
    """Word count and matches of each text of a shard."""
    get, shard = block.vocabulary.get, []
    for text in texts:
        words = words_of(text)
        shard.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
    counts = [len(x) for x in shard]
    begins = np.cumsum([0, *(n + 1 for n in counts)])
    gap = np.zeros(1, np.int32)
    found: list[list[tuple]] = [[] for _ in texts]
    for place, there, length in zip(*map(np.ndarray.tolist, longest_matches(
            np.concatenate([x for own in shard for x in (own, gap)]), block))):
        document = int(np.searchsorted(begins, place, "right")) - 1
        item = int(np.searchsorted(block.item_begins, there, "right")) - 1
        found[document].append((place - int(begins[document]), length, block.item_ids[item],
                                there - int(block.item_begins[item])))
    return counts, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_bytes: int) -> Iterator:
    """The benchmark as broadcast blocks of bounded size."""
    context, items, size = benchmark.sparkSession.sparkContext, [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).toLocalIterator()
    for item_id, text in rows:
        if items and size + len(text or "") > block_bytes:
            yield context.broadcast(BenchmarkBlock(items, window))
            items, size = [], 0
        items.append((item_id, text))
        size += len(text or "")
    yield context.broadcast(BenchmarkBlock(items, window))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a match) and all longest ``matches``.

    A match gives the first word and number of words in the document, the item
    and the first word in the item. One row comes back for every input row,
    repeated rows included. A null or empty text has no words and no match; an
    item without words matches nothing; matches of an item whose id is null
    carry a null ``item_id``. A text is searched whole, also one of a single word
    repeated. Other columns of ``docs``, whatever their names, are not read.
    """
    found = docs.select(F.col(id_col), F.col(text_col).alias("text"), F.array().cast(MATCHES).alias("matches"))
    id_field, text_field, matches_field = found.schema.fields
    blocks = _blocks(benchmark, item_col, item_text_col, window, block_bytes)
    following = next(blocks)
    while following:
        block, following = following, next(blocks, None)
        last = following is None

        def search(batches: Iterator[pa.RecordBatch], block=block, last=last) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                counts, found = _search(block.value, batch.column("text").to_pylist())
                names = MATCHES.elementType.names
                matches = [old + [dict(zip(names, m)) for m in new]
                           for old, new in zip(batch.column("matches").to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()) if last else batch.column(1),
                     pa.array(matches, batch.column("matches").type)],
                    names=[id_col, "n_words" if last else "text", "matches"])

        second = T.StructField("n_words", T.LongType()) if last else text_field
        found = found.mapInArrow(search, T.StructType([id_field, second, matches_field]))
        if not last:  # written, so that a task never holds more than one block
            found = stored(found, "benchmark-matches")
    ends = F.aggregate(
        F.array_sort("matches"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(m["start"] + m["length"] - F.greatest(m["start"], seen["end"]), F.lit(0)))
            .alias("n"),
            F.greatest(seen["end"], m["start"] + m["length"]).alias("end")),
        lambda seen: seen["n"])
    return found.select(id_col, "n_words", ends.alias("n_hit"), "matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no match with the benchmark.

    Null and empty texts stay. Rows and columns are kept as they are, repeated rows included.
    """
    for number, block in enumerate(_blocks(benchmark, item_col, item_text_col, window, block_bytes)):
        if number:  # written, so that a task never holds more than one block
            docs = stored(docs, "without-benchmark")

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text_col):
                _, found = _search(block.value, batch.column(text_col).to_pylist())
                yield batch.filter(pa.array([not f for f in found], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
