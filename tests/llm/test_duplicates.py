import random

import xxhash

from tests.llm.rows import docs, odd_texts
from vidmart.llm.line_dedup import dedup_lines, repeated_runs
from vidmart.llm.simhash import fingerprint, keep_one_of_each, links_in_list, near_duplicates


def simhash(text):
    """The fingerprint bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest index reachable over all pairs within two bits."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = odd_texts()
    long = [rng.choice("one two three four five six seven eight nine ten".split()) for _ in range(400)]
    for _ in range(60):  # a chain of small changes
        long[rng.randrange(400)] = "changed"
        texts.append(" ".join(long))
    prints = [simhash(t) for t in texts]
    assert prints == [fingerprint(t) for t in texts]
    expected = components(prints)
    rows = near_duplicates(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (int(r["fingerprint"], 16), r["component_id"]) == (prints[r["doc_id"]], expected[r["doc_id"]])
    kept = keep_one_of_each(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "n_words", "fingerprint"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


def test_a_full_posting_list_yields_links_not_pairs():
    prints = [(1 << 63) - (i << 8) for i in range(1 << 12)]
    assert len(links_in_list([p - (1 << 64) if p >> 63 else p for p in prints], 2)) < len(prints)


def without_repeats(texts, min_words):
    """Line numbers left in each text, by comparing every stretch of lines with all earlier ones."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.encode().split()] for t in texts]
    seen, gone = set(), [set() for _ in texts]
    for d, own in enumerate(lines):
        for begin in range(len(own)):
            n = 0
            for end in range(begin, len(own)):
                n += len(own[end][1].encode().split())
                if n < min_words:
                    continue
                if (run := tuple(x for _, x in own[begin:end + 1])) in seen:
                    behind = own[end + 1][0] if end + 1 < len(own) else texts[d].count("\n") + 1
                    gone[d].update(range(own[begin][0], behind))
                seen.add(run)
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if i not in g) if t is not None else None
            for t, g in zip(texts, gone)]


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(6)
    lines = ["a b", "c", "d e f", "", "g h i j k", " ", "l", "m n o p q r s t"]
    texts = [None, "", "\n", *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60))]
    texts += texts[-3:]
    for min_words in (1, 3, 5, 8):
        source = docs(spark, texts)
        result = dedup_lines(source, min_words=min_words)
        assert result.columns == [*source.columns, "lines_removed"]
        got = {r["doc_id"]: r["text"] for r in result.collect()}
        assert [got[i] for i in range(len(texts))] == without_repeats(texts, min_words)
    assert dedup_lines(docs(spark, texts).limit(0)).count() == 0


def maximal_runs(texts):
    """First and last line of the longest runs that begin at an earlier place too, by comparing all pairs of places."""
    lines = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.strip()] for t in texts]
    places = [(d, i) for d, own in enumerate(lines) for i in range(len(own))]
    found = {}
    for at, (d, i) in enumerate(places):
        longest = 0
        for e, j in places[:at]:
            n = 0
            while i + n < len(lines[d]) and j + n < len(lines[e]) and lines[d][i + n][1] == lines[e][j + n][1]:
                n += 1
            longest = max(longest, n)
        own = found.setdefault(d, [])
        if longest and (not own or i + longest > own[-1][1]):
            own.append((i, i + longest))
    return {d: [(lines[d][i][0], lines[d][end][0] - 1 if end < len(lines[d]) else texts[d].count("\n"))
                for i, end in own] for d, own in found.items() if own}


def test_runs_of_any_length_are_reported_whole(spark):
    rng = random.Random(8)
    story = [f"line {i}" for i in range(150)]
    texts = ["\n".join(story), "\n".join(["new", *story[3:140], "", "end"]), "\n".join(story[60:75] * 3), "x\n" * 40, None]
    texts += ["\n".join(rng.choices(["a", "b c", "", "d"], k=rng.randint(1, 15))) for _ in range(25)]
    texts += ["\n".join(story[rng.randrange(140):][:rng.randint(1, 30)] + story[rng.randrange(140):][:9]) for _ in range(12)]
    rows = repeated_runs(docs(spark, texts)).collect()
    assert {r["id"]: [(x["first"], x["last"]) for x in r["runs"]] for r in rows} == maximal_runs(texts)


def test_short_repeated_sentences_go_but_chance_repeats_can_stay(spark):
    notice, chance = "All rights reserved.", "And then."
    texts = [f"{name} tells a story of its own.\n{notice}\n{name} ends here.\n{chance}"
             for name in ("Ada", "Bob", "Cy")]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in dedup_lines(docs(spark, texts), min_words=3).collect()}
    assert got == {0: (texts[0], 0), **{i: (texts[i].replace(notice + "\n", ""), 1) for i in (1, 2)}}


def test_repeated_rows_are_reduced_to_one_and_null_ids_stay(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "a b c d"), (3, "x y z w"), (3, "x y z w"), (None, "q")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3]


def test_lines_can_be_removed_twice_in_a_row(spark):
    once = dedup_lines(docs(spark, ["one two three\nown", "one two three\nelse"]))
    twice = dedup_lines(once)
    assert twice.columns == once.columns and {r["lines_removed"] for r in twice.collect()} == {0}
