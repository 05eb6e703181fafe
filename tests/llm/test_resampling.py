import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from tests.llm.rows import docs, odd_texts
from vidmart.llm.resampling import kth_key, resample

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    """The bucket of each run of one or two words, straight from the definition."""
    words = _WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = words + [" ".join(w) for w in zip(words, words[1:])]
    return [crc32(r.encode()) % 10000 for r in runs], len(words)


def expected(texts, target, percent, min_words):
    found = [features(t) for t in texts]
    s, t = Counter(b for f, _ in found for b in f), Counter(b for x in target for b in features(x)[0])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for doc_id, (own, n) in enumerate(found):
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in own]
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(own), weight, weight + noise, None, n])
    able = sorted((r for r in rows if r[-1] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("percent, min_words", [(25, 20), (100, 1), (0, 0)])
def test_scores_and_ranks_equal_the_definition(spark, percent, min_words):
    texts, target = odd_texts(), odd_texts(11, 20, "a c The zz é".split())
    found = resample(docs(spark, texts).repartition(3), docs(spark, target), percent=percent, min_words=min_words)
    assert sorted(map(tuple, found.collect())) == expected(texts, target, percent, min_words)


def test_search_finds_every_place_with_few_pivots(spark):
    rows = spark.createDataFrame([(x % 7 if x % 5 else None, x) for x in range(60)], "a long, b long").repartition(3)
    order = [tuple(r) for r in rows.sort("a", "b").collect()]
    for k in (1, 2, 31, 60):
        assert kth_key(rows, k, ["a", "b"], pivots=3) == order[k - 1]
    assert kth_key(rows, 61, ["a", "b"]) is None and kth_key(rows, 0, ["a", "b"]) is None


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "one two three four five " * 5
    rows = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text)], "doc_id long, text string")
    found = resample(rows, rows.limit(0), percent=50).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert resample(rows.limit(0), rows).count() == 0
