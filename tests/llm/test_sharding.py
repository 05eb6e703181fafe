import random
from collections import Counter, defaultdict

from tests.llm.rows import docs, odd_texts
from vidmart.llm.sharding import difference, read_shards, with_shards, write_shards
from vidmart.session import new_run_dir


def test_parts_are_dealt_evenly():
    rng = random.Random(2)
    for n in (0, 1, 5, 300):
        sizes = [rng.randint(1, 1000) for _ in range(n)]
        total = Counter()
        for size, shard in zip(sizes, difference(sizes, 8)):
            total[shard] += size
        assert sum(total.values()) == sum(sizes)
        if n == 300:
            assert max(total.values()) - min(total.values()) <= 1
    # one after the other into the emptiest shard gives 7 and 11
    assert sorted([sum(s for s, d in zip([5, 5, 4, 3, 3], difference([5, 5, 4, 3, 3], 2)) if d == k) for k in (0, 1)]) \
        in ([9, 11], [10, 10])


def test_written_shards_hold_every_row_once_and_equal_texts_together(spark):
    texts = odd_texts() * 2
    source, path = docs(spark, texts).repartition(3), new_run_dir(spark, "test-shards")
    write_shards(source, path, shards=5)
    rows = read_shards(spark, path, source.schema)
    assert rows.columns == [*source.columns, "shard", "slot"]
    rows = rows.collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[r["text"] or ""].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_small_groups_that_share_parts_leave_shards_even(spark):
    texts = [f"{i} " * (i % 13 + 1) for i in range(3000)]
    found = with_shards(docs(spark, texts), shards=4, parts=200)
    total = Counter()
    for r in found.collect():
        total[r["shard"]] += len(r["text"]) + 1
    assert max(total.values()) - min(total.values()) <= 0.001 * sum(total.values())


def test_columns_named_like_the_results_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x", "y")], "doc_id long, text string, shard string, slot string")
    for source in (rows, rows.limit(0)):
        path = new_run_dir(spark, "test-shards")
        write_shards(source, path)
        found = read_shards(spark, path, source.schema)
        assert found.columns == ["doc_id", "text", "shard", "slot"]
        assert [r["slot"] for r in found.collect()] == [0] * source.count()
