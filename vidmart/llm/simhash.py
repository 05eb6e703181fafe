"""SimHash near-duplicates through an inverted index on the positional bytes of fingerprints.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least
``8 - d`` of their eight bytes, position by position. The index posts every
distinct fingerprint under each choice of that many positional bytes, so any two
that share a posting list have passed the count filter, and no others meet.
(Postings under single bytes would pair each fingerprint with one in 32 of all
others.) Fingerprints of one list differ in the ``d`` remaining bytes only, which
bounds the list's length whatever the number of documents; each list is verified
by flipping bits and yields one link per member at most, not its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from vidmart.llm.common import stored, text_slices
from vidmart.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: a bit is 1 if it is set in over half of the hashes of all word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends - 1).tolist()[min(shingle_words, len(words)) - 1:]
    hashes = np.fromiter([xxh64_intdigest(line[a:b], _SEED) for a, b in zip(begins, last)], np.uint64, len(last))
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # 64 bytes of bits for each hash
        part = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        bits += part.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row its id and ``fingerprint`` as a signed 64-bit number."""
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=[id_col, "fingerprint"])

    return source.mapInArrow(compute, T.StructType([source.schema[0], T.StructField("fingerprint", T.LongType())]))


def links_in_list(prints: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that connect a posting list's fingerprints as all pairs within ``max_bits`` bits would."""
    values = np.array(prints, np.int64).view(np.uint64)
    group = np.arange(values.size)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    order = np.argsort(values)
    values = values[order]
    differing = int(np.bitwise_or.reduce(values ^ values[0]))
    flips = [1 << b for b in range(64) if differing >> b & 1]
    links = []
    for size in range(1, max_bits + 1):
        for chosen in combinations(flips, size):
            other = values ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(values, other), values.size - 1)
            for i in np.flatnonzero((values[at] == other) & (other > values)).tolist():
                a, b = root(i), root(int(at[i]))
                if a != b:
                    group[max(a, b)] = min(a, b)
                    links.append((i, int(at[i])))
    signed = values.view(np.int64).tolist()
    return [(signed[a], signed[b]) for a, b in links]


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all within ``max_bits`` bits."""
    masks = [sum(0xFF << (8 * k) for k in range(8) if k not in out) for out in combinations(range(8), max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posted = distinct.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("choice", "shared")
    )
    lists = (posted.groupBy("choice", "shared").agg(F.collect_list("fingerprint").alias("prints"))
             .where(F.size("prints") > 1).select("prints"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for prints in batch.column(0).to_pylist() for link in links_in_list(prints, max_bits)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return lists.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Equal fingerprints are linked, and any two within ``max_bits`` bits; links
    are followed to the end. Null and blank texts have fingerprint zero, linked
    like any other. A null id never names a component unless all its ids are
    null. Repeated rows come back repeated; other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    links = stored(fingerprint_links(distinct.select("fingerprint"), max_bits), "fingerprint-links")
    groups = connected_components(links)
    # only linked fingerprints have a group; the others stand for themselves
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = stored(named, "fingerprint-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs``, all columns, for each group of near-duplicates: that with the smallest id.

    Of rows that share this id, one stays; rows with a null id all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    # an id of several rows is looked at apart, so that the other texts need no comparison
    ids = stored(found.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(
        F.min(F.col(id_col) == F.col("component_id")).alias("kept"), F.count("*").alias("n"))
        .where("not kept or n > 1"), "dropped-ids")
    once = docs.join(ids, docs[id_col] == ids["__id"], "left_anti")
    repeated = docs.join(ids.where("kept"), docs[id_col] == ids["__id"], "left_semi")
    return once.unionByName(repeated.dropDuplicates([id_col]))
