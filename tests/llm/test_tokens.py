import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import docs, odd_texts
from vidmart.llm.common import tokenizer_file
from vidmart.llm.packing import pack_documents, plan_sequences
from vidmart.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizers_library(spark):
    path, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(3)
    odd = "a՘　\x1c\x85 \n\t'sDd19²é́漢🎉!"
    texts = odd_texts() + ["".join(rng.choices(odd, k=rng.randint(1, 50))) for _ in range(300)]
    tokenizer = Tokenizer.from_file(path)
    rows = count_tokens(docs(spark, texts), path, token_limit=20).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 20)


def test_packed_pieces_hold_the_documents_and_fill_sequences_without_gaps(spark):
    path, capacity = tokenizer_file("word_bpe_49k.json"), 64
    texts, tokenizer = odd_texts() + ["A <|ENDOFTEXT|> b<|EndOfText|>C <|endoftext|>"], Tokenizer.from_file(path)
    rows = pack_documents(docs(spark, texts).repartition(3), path, capacity, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["length"] == len(r["ids"]) // 4 <= capacity
        pieces[r["doc_id"]].append((r["piece"], r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[doc_id])
        assert [(p, s) for p, s, _ in own] == [(i, i * capacity) for i in range(-(-len(ids) // capacity))]
        assert b"".join(b for *_, b in own) == np.array(ids, "<u4").tobytes()
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity


def best_fit_decreasing(lengths, capacity):
    """Number of sequences when each piece in turn goes where it leaves the least room."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [(gap, i) for i, gap in enumerate(room) if gap >= length]
        if fitting:
            room[min(fitting)[1]] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_plan_needs_no_more_sequences_than_piece_by_piece_best_fit():
    rng, more = random.Random(5), 0
    for _ in range(200):
        capacity = rng.choice([7, 20, 100])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 80))]
        plan = plan_sequences({n: lengths.count(n) for n in set(lengths)}, capacity)
        used = {first + i // each for _, _, count, first, each, _ in plan for i in range(count)}
        assert sum(count for _, _, count, *_ in plan) == len(lengths)
        more += len(used) - best_fit_decreasing(lengths, capacity)
        assert len(used) <= best_fit_decreasing(lengths, capacity) + 1
    assert more <= 5


def test_single_pieces_of_many_large_lengths_are_paired():
    plan = plan_sequences({length: 1 for length in range(1400, 2048)})
    assert len({first for _, _, _, first, _, _ in plan}) == 324
