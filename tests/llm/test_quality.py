import re
from collections import Counter

from tests.llm.rows import docs, odd_texts
from vidmart.llm.quality import RULES, SYMBOLS, drop_low_quality, quality_verdicts


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": sum((text or "").count(c) for c in SYMBOLS), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_counts_equal_plain_python(spark):
    texts = odd_texts() + ["\x0b# a\x0c\r\n|é*\r\n", "a b c d e f g h i " * 2, "x " * 9 + "y"]
    rows = quality_verdicts(docs(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got, expected = r["counts"].asDict(), counts(texts[r["doc_id"]])
        assert {k: got[k] for k in expected} == expected
        assert got["n_words"] >= 20 or "few_words" in r["failed_rules"]


def test_each_rule_rejects_its_case(spark):
    # made-up prose that passes, and the same with one fault each
    good = " ".join(f"the {a}{b} of" for a in ("river", "stone", "cloud") for b in ("way", "bank", "field", "side"))
    cases = {"few_words": "the end of it", "repeated_runs": f"{good} " * 2, "word_length": good.replace("the", "x" * 99),
             "symbols": good.replace("of", "of#"), "stop_words": re.sub("the|of", "zz", good),
             "repeated_lines": good + "\nfin" * 9}
    assert set(cases) == set(RULES)
    rows = {r["doc_id"]: r["failed_rules"] for r in quality_verdicts(docs(spark, [good, *cases.values()])).collect()}
    assert rows[0] == []
    for i, name in enumerate(cases, 1):
        assert name in rows[i]
    kept = drop_low_quality(docs(spark, [good, None, ""]))
    assert kept.columns == ["doc_id", "text", "n_words", "fingerprint"] and [r["doc_id"] for r in kept.collect()] == [0]
    assert drop_low_quality(docs(spark, [good]).limit(0)).count() == 0


def test_columns_named_like_the_results(spark):
    text = " ".join(f"the {a}{b} of" for a in ("river", "stone", "cloud") for b in ("way", "bank", "field", "side"))
    source = spark.createDataFrame([(1, text, "x", "y")], "doc_id long, text string, counts string, failed_rules string")
    assert drop_low_quality(source).collect() == source.collect()
    found = quality_verdicts(source)
    assert found.columns == ["doc_id", "text", "counts", "failed_rules"] and found.first()["counts"]["n_words"] == 36
    assert quality_verdicts(found).first() == found.first()


def test_stop_words_are_asked_of_languages_with_a_list(spark):
    # made-up prose of a language without a list, under different labels
    text = " ".join(f"{a}{b}" for a in ("река", "камень", "облако", "поле") for b in "абвгдежз")
    labels = ["ru", "en", None, "", "pt-BR", "de_AT", "EN", "мова"]
    source = spark.createDataFrame([(text, label) for label in labels], "text string, lang string")
    assert [r["failed_rules"] for r in quality_verdicts(source, language_col="lang").collect()] == [
        [] if label in ("ru", "pt-BR") else ["stop_words"] for label in labels]
    assert [r["lang"] for r in drop_low_quality(source, language_col="lang").collect()] == ["ru", "pt-BR"]
    assert drop_low_quality(source).count() == 0
