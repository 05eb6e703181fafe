"""Exact byte-pair token counts, merging the pre-tokens of a batch together as ragged arrays.

All symbols of all pre-tokens lie in one array with a row number beside it. In
each step every pre-token merges its own lowest-ranked pair at once, wherever it
occurs in it; what survives is counted. Texts are cut where white space allows
it, so each distinct piece is merged once per task and looked up afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vidmart.llm.common import text_slices

#: Pieces a task remembers before it starts afresh.
CACHE_PIECES = 400_000
#: Characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text into pieces that no pre-token crosses: a word with one space before it, or white space.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
#: Pieces that are one pre-token each.
_LETTERS = re.compile(" ?[A-Za-z]+")
_NONE = np.iinfo(np.int64).max


class PairMerger:
    """The merges of a byte-level BPE vocabulary (a ``tokenizers`` JSON file's content)."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocabulary = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged
        self.symbols = vocabulary
        self.split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NONE)

    def surviving(self, tokens: list[str]) -> np.ndarray:
        """Symbols left of each pre-token (given in the vocabulary's byte alphabet) after all merges."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        counts = lengths.copy()
        symbol = np.fromiter(map(self.symbols.__getitem__, chain.from_iterable(tokens)), np.int64, lengths.sum())
        row = np.repeat(np.arange(len(tokens)), lengths)
        while symbol.size > 1:
            rank = np.full(symbol.size, _NONE)
            rank[:-1] = np.where(row[:-1] == row[1:], self._rank(symbol[:-1], symbol[1:]), _NONE)
            begins = np.flatnonzero(np.diff(row, prepend=-1))
            sizes = np.diff(begins, append=symbol.size)
            lowest = np.minimum.reduceat(rank, begins)
            hit = (rank == np.repeat(lowest, sizes)) & (rank != _NONE)
            # of overlapping pairs (as in "aaa") every second one gives way to the one before it
            run_begin = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), np.arange(hit.size), 0))
            hit &= (np.arange(hit.size) - run_begin) % 2 == 0
            at = np.flatnonzero(hit)
            symbol[at] = self.merged[rank[at]]
            counts -= np.bincount(row[at], minlength=len(tokens))
            stays = np.repeat(lowest != _NONE, sizes)
            stays[at + 1] = False
            symbol, row = symbol[stays], row[stays]
        return counts

    def count_pieces(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece of text."""
        tokens = [[piece.replace(" ", "\u0120")] if _LETTERS.fullmatch(piece) else [t for t, _ in self.split(piece)]
                  for piece in pieces]
        distinct = list(dict.fromkeys(chain.from_iterable(tokens)))
        counts = dict(zip(distinct, self.surviving(distinct).tolist())) if distinct else {}
        return [sum(map(counts.__getitem__, own)) for own in tokens]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 token_limit: int = 1024) -> DataFrame:
    """Per row: ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``token_limit`` tokens).

    Counts equal those of the ``tokenizers`` library for a byte-level BPE file
    without begin and end tokens; the string of a special token inside a text is
    that one token. Null counts as an empty text. Repeated rows come back
    repeated; other columns are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = PairMerger(definition.value), {}
        for batch in text_slices(batches):
            texts, specials, pieces = batch.column("text").to_pylist(), [], []
            for text in texts:
                text, n = text or "", 0
                if merger.special and merger.special.search(text):
                    parts = merger.special.split(text)
                    n = len(parts) - 1
                    pieces.append([p for part in parts for p in _PIECES.findall(part)])
                else:
                    pieces.append(_PIECES.findall(text))
                specials.append(n)
            if len(known) > CACHE_PIECES:
                known.clear()
            new = list(set().union(*pieces).difference(known))
            known.update(zip(new, merger.count_pieces(new)))
            counts = [n + sum(map(known.__getitem__, own)) for n, own in zip(specials, pieces)]
            sizes = [len((text or "").encode("utf-8", "surrogatepass")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > token_limit for n in counts], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return source.mapInArrow(count, T.StructType([
        source.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())]))
