"""Best-fit packing of tokenized documents into training sequences.

A piece longer than a third of a sequence shares it with one other such piece at
most, so these are matched first, each with the longest partner that fits.
Smaller pieces, longest first, then go where they leave the least room.

The plan needs only the number of pieces of each length: it has some rows for
each length up to the capacity, however many documents there are. Each piece
finds its place by its number among the pieces of the same length.
"""

from __future__ import annotations

import bisect
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vidmart.llm.common import stored, text_slices

CAPACITY = 4096
#: Words a task remembers with their ids before it starts afresh.
CACHE_WORDS = 500_000

#: Letters that the vocabulary's normalizer leaves as they are, and words of nothing else.
_LETTERS = "a-zà-öø-ÿ"
_LOWER = re.compile(f"[{_LETTERS}]+")
#: Text in which letters and other characters are always separate pre-tokens (special tokens begin with "<").
_PLAIN = re.compile(rf"[!-&(-;=-@\[-~{_LETTERS[3:]}]+")
_RUNS = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}]+")
#: Accented letters in the vocabulary's byte alphabet, which has other characters for bytes that don't print.
_BYTES = {c: "Ã" + chr({0xA0: 322, 0xAD: 323}.get(c - 0x40, c - 0x40)) for c in range(0xE0, 0x100)}

PLAN = T.StructType([T.StructField(n, T.LongType()) for n in (
    "length", "first", "count", "first_sequence", "per_sequence", "begin")])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN``.

    A row puts pieces number ``first`` to ``first + count - 1`` of a length into
    sequences from ``first_sequence`` on, ``per_sequence`` in each, from token
    ``begin`` on.
    """
    left, taken, plan, sequences = dict(counts), defaultdict(int), [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    free: list[int] = []  # the keys of room that have sequences, ascending

    def put(length: int, count: int, first_sequence: int, each: int, begin: int) -> None:
        plan.append((length, taken[length], count, first_sequence, each, begin))
        taken[length] += count
        left[length] -= count

    def leave(gap: int, first_sequence: int, n: int) -> None:
        if gap and n:
            if not room[gap]:
                bisect.insort(free, gap)
            room[gap].append((first_sequence, n))

    large = sorted(length for length in counts if length * 3 > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        fits = bisect.bisect_right(large, capacity - length)
        if fits == len(large) and left[length] == 1:
            fits -= 1  # the last piece of a length has no partner among its own
        while fits and not left[large[fits - 1]]:
            large.pop(fits - 1)
            fits -= 1
        partner = large[fits - 1] if fits else None
        if partner is None:
            n = left[length]
            put(length, n, sequences, 1, 0)
            leave(capacity - length, sequences, n)
        elif partner == length:
            n = left[length] // 2
            put(length, 2 * n, sequences, 2, 0)
            leave(capacity - 2 * length, sequences, n)
        else:
            n = min(left[length], left[partner])
            put(length, n, sequences, 1, 0)
            put(partner, n, sequences, 1, length)
            leave(capacity - length - partner, sequences, n)
        sequences += n

    for length in sorted((n for n in counts if n * 3 <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(free, length)
            if at == len(free):  # none has room: open as many as the rest fills, at least one
                n = max(1, left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = free[at]
            first, n = room[gap].pop()
            if not room[gap]:
                free.pop(at)
            each = min(gap // length, left[length])
            full = min(n, left[length] // each)
            put(length, full * each, first, each, capacity - gap)
            leave(gap - each * length, first, full)
            leave(gap, first + full, n - full)
    return plan


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, filled by the tokenizer as words turn up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        if _LOWER.fullmatch(text):  # one pre-token, as it is
            packed = array("I", [token.id for token in self.merge(text.translate(_BYTES))]).tobytes()
        elif _PLAIN.fullmatch(text) and len(runs := _RUNS.findall(text)) > 1:
            packed = b"".join([self[run.encode()] for run in runs])
        else:
            packed = array("I", self.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = packed
        return packed


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Documents as token ids with ``end_id`` behind each, cut into pieces of ``capacity`` where longer.

    The vocabulary must drop white space, so that a text's ids are those of its
    words in turn. ``share`` and ``number`` tell pieces of the same length apart:
    a task's number, and a running number in that task.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(Tokenizer.from_str(definition.value)).__getitem__
        seen = [0] * (capacity + 1)
        for batch in text_slices(batches):
            rows: list[tuple] = []
            for k, text in enumerate(batch.column("text").to_pylist()):
                words = (raw := (text or "").encode("utf-8", "replace")).split()
                if b"\xcc" not in raw and b"\xcd" not in raw:  # no accent that a capital letter may take up differently
                    # lower-casing could turn a word with "<" into a special token
                    words = raw.lower().split() if b"<" not in raw else [w if b"<" in w else w.lower() for w in words]
                ids = b"".join(map(ids_of, words)) + end
                for start in range(0, len(ids), 4 * capacity):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((k, start // (4 * capacity), start // 4, length, zlib.crc32(own), seen[length],
                                 own if keep_ids else None))
                    seen[length] += 1
            at, *columns, packed = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), *(pa.array(c, pa.int64()) for c in columns),
                 *([pa.array(packed, pa.binary())] if keep_ids else [])], names=schema.names[:6 + keep_ids])

    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema[0], *(T.StructField(n, T.LongType()) for n in (
        "piece", "start", "length", "ids_crc32", "number"))])
    if keep_ids:
        schema.add("ids", T.BinaryType())
    return source.mapInArrow(cut, schema).withColumn("share", F.spark_partition_id())


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    One row per piece: the document's id, ``piece``, ``start`` and ``length``
    in the document's ids, ``ids_crc32`` over them, ``sequence_id`` and the
    ``offset`` there; with ``keep_ids`` also ``ids``, little-endian 32-bit numbers.
    A null or empty text is the end token alone. Repeated rows are packed each.
    Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, keep_ids), "token-pieces")
    shares = stored(pieces.groupBy("length", "share").agg(F.count("*").alias("n")), "piece-lengths")
    # at most one row for each length up to the capacity
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN)
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    begins = shares.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(begins, ["length", "share"]).withColumn("number", F.col("number") + F.col("before"))
    place = F.col("number") - F.col("first")
    return (
        numbered.join(F.broadcast(plan), "length")
        .where((place >= 0) & (place < F.col("count")))
        .select(id_col, "piece", "start", "length", "ids_crc32",
                (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
                (F.col("begin") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
                *(["ids"] if keep_ids else []))
    )
