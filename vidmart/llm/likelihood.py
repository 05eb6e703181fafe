"""Document probability from a lattice of subword pieces.

An existing vocabulary's pieces span each word in many ways. Every piece has a
score, its share of the pieces of all different training words of a language, and
a word's probability is the sum over all its segmentations, found by a forward
recursion over log probabilities.
Pieces begin words but never cross into the next, so a document's probability is
the product over its words and its end.

A word seen in training is also an entry of its own, with its share of the training
tokens less an absolute discount. What the discount takes from all entries goes to
the lattice, which spells words that training has not seen.

Each frequent language has its own shares; all others, and texts without a language,
share one set. These sets are the parts of one mixture, weighted by their numbers of
documents: a text is scored under each of them and the probabilities are added up, so
its score doesn't depend on the language it is labelled with.

Word counts grow with the corpus and stay in Spark. Only words that make up at
least one in ``COMMON`` tokens, of which there can be no more than that, are handed
to all tasks; documents meet the scores of rarer words in a join without hot keys.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from vidmart.llm.common import stored, text_slices

COMMON = 1_000_000
#: Languages with word and piece shares of their own, the most frequent ones.
LANGUAGES = 8
#: Different words a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Bytes of words whose lattices are worked out together (a longer word is worked out alone).
LATTICE_BYTES = 1 << 17
SMOOTHING = 0.1
_BEGIN = "▁".encode()
_LN10 = math.log(10)


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


class Lattice:
    """Pieces of a SentencePiece vocabulary with natural log probabilities by language.

    ``counts`` has a row for each language and a column for each piece of the vocabulary.
    """

    def __init__(self, model: bytes, counts: np.ndarray):
        pieces = SentencePieceProcessor(model_proto=model)
        #: Rows of ``scores`` by piece. A byte and a character that are the same text share one.
        self.pieces: dict[bytes, int] = {}
        usable, rows = [], []
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if pieces.is_byte(i):
                text = bytes([int(piece[3:5], 16)])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or "▁" in piece[1:]):
                text = piece.encode()
            else:
                continue
            usable.append(i)
            rows.append(self.pieces.setdefault(text, len(self.pieces)))
        own = counts.T[usable] + SMOOTHING
        total = own.sum(axis=0) + SMOOTHING
        shares = np.zeros((len(self.pieces), len(counts)))
        np.add.at(shares, rows, own / total)
        self.scores, self.end = np.log(shares), np.log(SMOOTHING / total)
        self.sizes = np.array(list(map(len, self.pieces)))
        #: Also the beginnings of pieces that are none themselves, with -1.
        self.steps = {piece[:n]: -1 for piece in self.pieces for n in range(1, len(piece))} | self.pieces

    def words(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word (row) by language, over all its segmentations.

        The empty word is the end of a text.
        """
        get = self.steps.get
        # places in all words, one after the other, and the pieces that begin there
        begins, found, places = array("q"), array("i"), 0
        for word in words:
            text = _BEGIN + word
            size = len(text)
            for begin in range(size):
                for end in range(begin + 1, size + 1):
                    piece = get(text[begin:end])
                    if piece is None:  # no longer piece begins like this
                        break
                    if piece >= 0:
                        begins.append(places + begin)
                        found.append(piece)
            places += size + 1
        sizes = np.array([len(_BEGIN) + len(word) + 1 for word in words])
        first = np.cumsum(sizes) - sizes
        begin, piece = np.asarray(begins), np.asarray(found)
        end = begin + self.sizes[piece]
        length = end - np.repeat(first, sizes)[end]
        order = np.argsort(length, kind="stable")
        begin, end, piece, length = begin[order], end[order], piece[order], length[order]
        steps = np.flatnonzero(np.diff(length, prepend=0, append=0)).tolist()
        forward = np.zeros((places, self.end.size))
        # all words move on by one byte at a time
        for low, high in zip(steps, steps[1:]):
            target = end[low:high]
            start = np.flatnonzero(np.diff(target, prepend=-1))
            paths = forward[begin[low:high]] + self.scores[piece[low:high]]
            best = np.maximum.reduceat(paths, start)
            paths -= np.repeat(best, np.diff(start, append=high - low), axis=0)
            forward[target[start]] = best + np.log(np.add.reduceat(np.exp(paths), start))
        result = forward[first + sizes - 1]
        result[[not word for word in words]] = self.end
        return result


def _count_words(source: DataFrame) -> DataFrame:
    """Per ``word``: its count in training texts, and by language in these and in all.

    The empty word counts the texts' ends.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, learned = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for language, totals in seen.items():
                words = list(totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.binary()), pa.array([language] * len(words), pa.int32()),
                     pa.array(map(learned[language].__getitem__, words), pa.int64()),
                     pa.array(totals.values(), pa.int64())], names=["word", "language", "train", "total"])

        for batch in text_slices(batches):
            for text, held, language in zip(*(batch.column(n).to_pylist() for n in ("text", "held_out", "language"))):
                words = words_of(text) + [b""]
                seen[language].update(words)
                if not held:
                    learned[language].update(words)
            if sum(map(len, seen.values())) > COUNTED_WORDS:
                yield from counted()
                seen.clear()
                learned.clear()
        yield from counted()

    counts = source.select("text", "held_out", "language").mapInArrow(
        count, "word binary, language int, train long, total long")
    # tasks hand on counts, not words, so that one shuffle by word serves both sums
    by_language = counts.repartition("word").groupBy("word", "language").agg(
        F.sum("train").alias("train"), F.sum("total").alias("total"))
    return by_language.groupBy("word").agg(
        F.sum("train").alias("corpus"), F.collect_list(F.struct("language", "train", "total")).alias("by_language"))


def _lattice(words: DataFrame, model, languages: int) -> Lattice:
    """The lattice with the pieces' shares in the different training words of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model.value)
        size = pieces.get_piece_size()
        counts = np.zeros(languages * size, np.int64)
        for batch in batches:
            found = pieces.encode([w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()],
                                  num_threads=1)
            first = np.repeat(batch.column("language").to_numpy().astype(np.int64) * size, list(map(len, found)))
            counts += np.bincount(first + np.fromiter(chain.from_iterable(found), np.int64), minlength=counts.size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["place", "n"])

    known = words.where("train > 0 and word != X''").select("word", "language")
    found = known.mapInArrow(count, "place long, n long").groupBy("place").agg(
        F.sum("n").alias("n")).toArrow()  # a row for each language and piece of the vocabulary at most
    counts = np.zeros((languages, SentencePieceProcessor(model_proto=model.value).get_piece_size()), np.int64)
    counts.flat[found["place"].to_numpy()] = found["n"].to_numpy()
    return Lattice(model.value, counts)


def _score_words(counts: DataFrame, model, languages: int, tokens: int, types: int) -> DataFrame:
    """Per ``word``: ``total``, whether training ``known`` it, ``base``, and ``score`` by language (both log10)."""
    words = counts.select("word", F.inline("by_language"))
    own_tokens, discount, new = np.ones(languages), np.full(languages, 0.5), np.zeros(languages)
    for r in words.groupBy("language").agg(F.sum("train").alias("tokens"), *(
            F.count(F.when(F.expr(f"train {which}"), 1)).alias(name) for name, which in (
                ("types", "> 0"), ("once", "= 1"), ("twice", "= 2")))).where("tokens > 0").collect():
        k = r["language"]
        if r["once"]:
            discount[k] = min(0.95, r["once"] / (r["once"] + 2 * r["twice"]))
        own_tokens[k], new[k] = r["tokens"], math.log(discount[k] * r["types"] / r["tokens"])
    lattice = words.sparkSession.sparkContext.broadcast(_lattice(words, model, languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word", LATTICE_BYTES):
            own = batch.column("by_language")
            word = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            language, seen, total = (c.to_numpy() for c in own.flatten().flatten())
            train = np.zeros((len(own), languages))
            train[word, language] = seen
            with np.errstate(divide="ignore"):
                entry = np.log(np.maximum(train - discount, 0) / own_tokens)
            scores = np.logaddexp(entry, new + lattice.value.words(batch.column("word").to_pylist())) / _LN10
            corpus = batch.column("corpus").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(np.bincount(word, total, len(own)).astype(np.int64)),
                 pa.array((corpus > 0).astype(np.int64)),
                 pa.array(np.log10((corpus + SMOOTHING) / (tokens + SMOOTHING * (types + 1)))), _lists(scores)],
                names=["word", "total", "known", "base", "score"])

    return counts.mapInArrow(score, "word binary, total long, known long, base double, score array<double>")


def _lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _numbered_languages(docs: DataFrame, language: Column, held_out: Column, most: int) -> tuple[Column, np.ndarray]:
    """A number for each document's language, and the log10 share of each number in the training documents."""
    counts = docs.where(~held_out).groupBy(language.alias("language")).agg(F.count("*").alias("n"))
    everyone = counts.agg(F.sum("n")).first()[0] or 0
    own = counts.where("language is not null").orderBy(F.desc("n"), "language").limit(most).collect()
    number = F.coalesce(F.array_position(F.array(*(F.lit(r["language"]) for r in own)), language) - 1, F.lit(-1)) \
        if own else F.lit(-1)
    sizes = np.array([*(r["n"] for r in own), everyone - sum(r["n"] for r in own)])
    return F.when(number < 0, len(own)).otherwise(number).cast("int"), np.log10((sizes + 1) / (everyone + sizes.size))


def document_likelihoods(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                         held_out_col: str = "held_out", language_col: str | None = None,
                         common: int = COMMON, languages: int = LANGUAGES) -> DataFrame:
    """Per row, the log10 probability of its text: ``base_score`` by word counts, ``score`` by the lattice.

    Texts whose ``held_out_col`` is true are scored but not learned from (null:
    learned from). ``n_tokens`` counts words and one end, ``n_known`` those seen
    in training, ``train_tokens`` all training tokens. A null or empty text is
    its end alone. With ``language_col``, the ``languages`` most frequent ones in
    training are learned apart; other and null languages are learned together. A
    text's own language plays no part in its score.
    Repeated rows come back repeated; other columns are not read.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    held_out = F.coalesce(F.col(held_out_col), F.lit(False))
    language = F.col(language_col).cast("string") if language_col else F.lit(None).cast("string")
    number, prior = _numbered_languages(docs, language, held_out, languages)
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"), held_out.alias("held_out"))
    counts = stored(_count_words(docs.select(F.col(text_col).alias("text"), held_out.alias("held_out"),
                                             number.alias("language"))), "word-counts")
    sums = counts.agg(F.sum("corpus").alias("tokens"), F.count(F.when(F.col("corpus") > 0, 1)).alias("types"),
                      F.sum(F.aggregate("by_language.total", F.lit(0).cast("long"), lambda a, b: a + b)).alias("all")
                      ).first()
    tokens, all_tokens = sums["tokens"] or 0, sums["all"] or 0
    scores = stored(_score_words(counts, model, prior.size, tokens, sums["types"]), "word-scores")
    often = scores.where(F.col("total") * common >= all_tokens).drop("total").toArrow()
    places = {word: i for i, word in enumerate(often["word"].to_pylist())}
    by_language = pc.list_flatten(often["score"]).to_numpy().reshape(-1, prior.size)
    table = spark.sparkContext.broadcast((
        places, np.append(often["known"].to_numpy(), 0), np.append(often["base"].to_numpy(), 0),
        np.vstack([by_language, np.zeros(prior.size)])))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, known, base, score = table.value
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        for batch in text_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                words = words_of(text) + [b""]
                at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                rare = Counter([words[i] for i in np.flatnonzero(at < 0).tolist()])
                rows.append((len(words), int(known[at].sum()), float(base[at].sum()),
                             score[at].sum(axis=0) + prior, [{"word": w, "n": n} for w, n in rare.items()]))
            n, k, b, s, rare = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column("held_out"), pa.array(n, pa.int64()), pa.array(k, pa.int64()),
                 pa.array(b, pa.float64()), _lists(np.array(s)), pa.array(rare, rare_type)], names=schema.names)

    schema = T.StructType([source.schema[0], T.StructField("held_out", T.BooleanType()),
                           *T.StructType.fromDDL("n_tokens long, known long, base double, score array<double>, "
                                                 "rare array<struct<word: binary, n: bigint>>").fields])
    texts = stored(source.mapInArrow(add_up, schema).withColumn("row", F.monotonically_increasing_id()), "texts")
    rare = texts.select("row", F.inline("rare")).join(scores.drop("total"), "word")
    rare = rare.groupBy("row").agg(
        *(F.sum(F.col("n") * F.col(c)).alias(f"rare_{c}") for c in ("known", "base")),
        F.array(*(F.sum(F.col("n") * F.col("score")[k]) for k in range(prior.size))).alias("rare_score"))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"rare_{name}"), F.lit(0))

    parts = F.when(F.col("rare_score").isNull(), F.col("score")).otherwise(
        F.zip_with("score", "rare_score", lambda a, b: a + b))
    likeliest = F.array_max("parts")
    whole = likeliest + F.log10(F.aggregate("parts", F.lit(0.0), lambda a, p: a + F.pow(F.lit(10.0), p - likeliest)))
    return texts.drop("rare").join(rare, "row", "left").withColumn("parts", parts).select(
        id_col, "held_out", "n_tokens", both("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), whole.alias("score"))
