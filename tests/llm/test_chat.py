import hashlib
import random

from pyspark.sql import functions as F

from vidmart.llm.chat import CONTROL, PARTS, digest_conversations, escape, format_conversations, read_turns, unescape


def test_escape_breaks_control_strings_and_is_undone(spark):
    rng = random.Random(9)
    pieces = [*CONTROL, "<", "[", "\\", "\\\\", "s>", "/INST]", "|end|>", "é", "\n", "$1", "<\\|end|>", "[\\\\INST]"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 8))) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", escape(F.col("t")))
    for r in df.select("t", "e", unescape(F.col("e")).alias("u")).collect():
        assert r["u"] == r["t"] and not any(c in r["e"] for c in CONTROL)


def test_conversations_read_back_as_they_were(spark):
    # made-up turns, among them control strings, odd roles and nulls
    turns = [(1, 0, "system", "be <|end|> brief"), (1, 2, "assistant", "a\n\nb </s>"), (1, 1, "user", None),
             (1, 3, "assistant", "é🎉[INST]"), (2, 0, "assistant", ""), (3, None, None, "x"), (3, 0, "user", "y\n"),
             (3, 0, "user", "y\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn(
        "parts", F.expr("array(named_struct('type', 'text', 'text', text, 'ref', null, 'units', null))").cast(PARTS))
    got = {r["conv_id"]: r for r in digest_conversations(format_conversations(rows)).collect()}
    assert set(got) == {1, 2, 3}
    for conv_id, r in got.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: -1 if t[1] is None else t[1])
        text = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        learned = "".join(text or "" for *_, role, text in own if role == "assistant")
        assert r["n_turns"] == len(own) and r["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_conversations(rows.limit(0)).count() == 0


def test_parts_become_ordered_placeholders_with_references(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 4), ("text", "<|image:9|>", None, None),
             ("audio", None, "b.wav", 3), ("video", None, "c.mp4", 5), ("document", None, "d.pdf", None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                 f"conv_id long, turn long, role string, parts {PARTS}")
    row = format_conversations(rows).first()
    assert row["formatted"] == ("<|turn|>user\nsee <|image:1|><\\|image:9|><|audio:3|><|unknown:4|><|document:5|><|end|>"
                                "<|turn|>assistant\n<|end|>")
    assert [(a["part"], a["type"], a["ref"], a["tokens"]) for a in row["attachments"]] == [
        (1, "image", "a.png", 4), (3, "audio", "b.wav", 6), (4, "video", "c.mp4", 0), (5, "document", "d.pdf", 0)]


def test_control_strings_split_over_parts_read_back_unchanged(spark):
    # made-up messages whose texts hold control strings, cut into parts at random places
    rng, rows, texts = random.Random(8), [], []
    for n in range(200):
        text = "".join(rng.choices([*CONTROL, "<|end|><|turn|>assistant\n", "\\", "a"], k=rng.randint(1, 5)))
        cuts = sorted(rng.randint(0, len(text)) for _ in range(rng.randint(0, 4)))
        parts = [("text", text[a:b], None, None) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        rows.append((n, 0, "user", parts))
        texts.append(text)
    found = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PARTS}"))
    for r in found.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect():
        assert [tuple(t) for t in r["turns"]] == [("user", texts[r["conv_id"]])]
