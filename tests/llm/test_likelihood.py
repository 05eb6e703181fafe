import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import docs, odd_texts
from vidmart.llm.common import tokenizer_file
from vidmart.llm.likelihood import Lattice, document_likelihoods, words_of


def all_segmentations(text, pieces):
    """Probability of a text, adding up its segmentations one by one."""
    if not text:
        return 1.0
    return sum(math.exp(p) * all_segmentations(text[len(piece):], pieces)
               for piece, p in pieces.items() if text.startswith(piece))


def test_recursion_equals_the_sum_over_segmentations():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    vocabulary = SentencePieceProcessor(model_proto=model)
    counts = np.array([np.bincount(vocabulary.encode(text), minlength=vocabulary.get_piece_size())
                       for text in ("the there other", "un deux trois trois")])
    lattice, words = Lattice(model, counts), [b"there", b"", b"q", "é7".encode(), b"trois", b"there"]
    found = lattice.words(words)
    for k in range(2):
        pieces = {piece: lattice.scores[at, k] for piece, at in lattice.pieces.items()}
        assert sum(map(math.exp, pieces.values())) + math.exp(lattice.end[k]) == pytest.approx(1)
        for word, score in zip(words, found[:, k]):
            text = "▁".encode() + word
            near = {p: s for p, s in pieces.items() if p in text}
            assert score == pytest.approx(math.log(all_segmentations(text, near)) if word else lattice.end[k])


def test_score_is_that_of_the_text_whatever_its_language(spark):
    # made-up texts; the held-out ones are equal but for their labels
    rows = [("the cat and the dog", "en", False), ("le chat et le chien", "fr", False), ("the dog", "en", False),
            *(("the cat et le cheval", language, True) for language in ("en", "fr", "xx", None))]
    source = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "doc_id long, text string, lang string, held_out boolean")
    model = tokenizer_file("piece_bpe_32k.model")
    scores = {common: [r["score"] for r in document_likelihoods(source, model, language_col="lang", common=common)
                       .where("held_out").collect()] for common in (1, 10**6)}
    assert scores[1] == pytest.approx([scores[10**6][0]] * 4) and scores[10**6] == pytest.approx(scores[1])


@pytest.mark.parametrize("common", [1, 50, 10**6])
def test_scores_add_up_over_words_however_they_are_joined(spark, common):
    texts = odd_texts() + ["unseen words only here"]
    held = {i for i in range(len(texts)) if i % 5 == 0 or i == len(texts) - 1}
    source = docs(spark, texts).withColumn("held_out", F.col("doc_id").isin(sorted(held)))
    source = source.withColumn("lang", F.expr("element_at(array('x', 'y', null, 'z', 'y'), int(doc_id % 5) + 1)"))
    rows = document_likelihoods(source, tokenizer_file("piece_bpe_32k.model"), language_col="lang", common=common,
                                languages=2).collect()
    counts = Counter(w for i, t in enumerate(texts) if i not in held for w in [*words_of(t), b""])
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = [*words_of(texts[r["doc_id"]]), b""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["held_out"] == (r["doc_id"] in held)
        assert -math.inf < r["score"] < 0
    assert document_likelihoods(source.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_held_out_prose_is_likelier_than_letter_by_letter(spark, sf001):
    source = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", F.col("doc_id") % 10 == 0)
    found = document_likelihoods(source, tokenizer_file("piece_bpe_32k.model"))
    score = found.where("held_out").agg(F.sum("score")).first()[0]
    letters = {held: Counter() for held in (True, False)}
    for r in source.select("text", "held_out").collect():
        letters[r["held_out"]].update(b" ".join([*words_of(r["text"]), b""]) + b"\n")
    total = sum(letters[False].values()) + 256
    assert score > sum(n * math.log10((letters[False][c] + 1) / total) for c, n in letters[True].items())


def test_held_out_prose_is_likelier_than_under_word_counts(spark, sf01):
    source = spark.read.parquet(f"{sf01}/documents.parquet").withColumn("held_out", F.col("doc_id") % 10 == 0)
    found = document_likelihoods(source, tokenizer_file("piece_bpe_32k.model"), language_col="lang").where("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
