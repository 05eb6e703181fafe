import random

from tests.llm.rows import docs, odd_texts
from vidmart.llm.periodic_runs import periodic_runs
from vidmart.llm.queries import run_digests


def brute_force(words):
    """Runs by comparing the words at every distance."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - begin
            run = words[begin:begin + length]
            if length >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((begin, length, period))
            begin = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts(n=300):
    rng = random.Random(4)
    for _ in range(n):
        words = []
        while len(words) < rng.choice([5, 40, 150]):
            part = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
            words += part * rng.choice([1, 1, 2, 5, 9]) + part[:rng.randint(0, len(part))]
        yield rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    texts = [*odd_texts(), *periodic_texts(), "a b " * 50_000]
    rows = periodic_runs(docs(spark, texts).repartition(3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        if text and len(text) > 100_000:
            assert list(map(tuple, row["runs"])) == [(0, 100_000, 2)] and row["collapsed"] == "a b"
            continue
        words = (text or "").encode().split()
        runs = brute_force(words)
        assert list(map(tuple, row["runs"])) == runs
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert row["collapsed"] == (b" ".join(kept).decode() if runs else text)


def test_digest_names_the_longest_run(spark):
    found = {r["doc_id"]: r for r in run_digests(periodic_runs(docs(spark, ["a a a a a a b b b b b b", None, " x  y"])))
             .collect()}
    assert tuple(found[0])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(found[1])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs(spark, [])).count() == 0
