import re
import tracemalloc

from tests.llm.rows import docs, odd_texts
from vidmart.llm.decontaminate import BenchmarkBlock, _search, benchmark_matches, drop_contaminated

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text, items, window):
    """Hit word places and items, by comparing every window with every place."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    return len(own), len(hit), found


def test_equals_brute_force_in_one_block_and_in_many(spark):
    texts = odd_texts()
    items = [(str(i), t) for i, t in enumerate([None, "", "ab c", "a b c d e ab a b c d", *odd_texts(8, 12)[8:]])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 60):
        rows = benchmark_matches(docs(spark, texts), benchmark, window=4, block_bytes=block_bytes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            found = {m["item_id"] for m in r["matches"]}
            assert (r["n_words"], r["n_hit"], found) == hits(texts[r["doc_id"]], items, 4)


def test_match_is_as_long_as_the_texts_agree(spark):
    benchmark = spark.createDataFrame([("q", "one two three four five six")], "item_id string, text string")
    row = benchmark_matches(docs(spark, ["x Two, three FOUR five y"]), benchmark, window=3).first()
    assert [tuple(m) for m in row["matches"]] == [(1, 4, "q", 1)]


def test_removes_affected_rows_with_all_columns(spark):
    source = docs(spark, ["say one two three", "one two", None, "one two three"])
    benchmark = spark.createDataFrame([("q", "one two three"), (None, None)], "item_id string, text string")
    kept = drop_contaminated(source, benchmark)
    assert kept.columns == source.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    assert drop_contaminated(source, benchmark.limit(0)).count() == 4
    assert drop_contaminated(source.limit(0), benchmark).count() == 0


def test_a_word_repeated_in_both_texts_takes_little_memory(spark):
    text = "la " * 8000
    tracemalloc.start()
    _, (found,) = _search(BenchmarkBlock([("q", text)], 10), [f"{text} end"])
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert max(length for _, length, *_ in found) == 8000
    assert {place for place, *_ in found} == {0, *range(1, 7991)}
