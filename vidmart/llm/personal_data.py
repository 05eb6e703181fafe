"""Personal data in texts: exact formats first, then what their surroundings give away.

Matches of the exact formats are the seeds. The words before a seed form a
pattern; patterns and the identifiers found behind them make a graph. Spark
scores it in turns: a pattern is as good as the share of its identifiers that are
known to be of one kind, an identifier as good as its best pattern. Identifiers in
looser formats that stand behind patterns of high confidence are then added.
Each different identifier counts once, so copies of a text prove nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidmart.llm.common import stored, text_slices

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Share of a pattern's identifiers that must be known, and how many must be seeds.
MIN_CONFIDENCE = 0.8
MIN_SEEDS = 5

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile("[0-9@]")
#: Looser formats of each kind that a pattern can confirm.
_LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]+ ?(?:@|\(at\)|\[at\]) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]+)+"),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}:?[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<![\w.])[0-9]{4}(?:[ ./-]?[0-9]{4}){2}[ ./-]?[0-9]{1,7}(?!\w)"),
    "phone": re.compile(r"(?<![\w.+])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,5}){2,4}(?!\w)"),
}
_CONTEXT = re.compile(r"[^\W\d_]+|[=:#]")

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                     T.StructField("end", T.LongType())])
FOUND = T.StructType([*SPAN.fields, T.StructField("value", T.StringType()), T.StructField("pattern", T.StringType()),
                      T.StructField("seed", T.BooleanType())])


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in the exact formats, leftmost first within each kind, by code point."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        local = text[end:at]
        begin = len(local.rstrip(_LOCAL)) + end
        match = _DOMAIN.match(text, at) if begin < at else None
        if match:
            spans.append(("email", begin, match.end()))
        end = match.end() if match else at + 1
        at = text.find("@", end)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def _may_hold_any(text: str) -> bool:
    """Whether a text has what every format needs: a digit, an @ or its spelling, or the colons of an IPv6 address."""
    return bool(_HINT.search(text)) or "(at)" in text or "[at]" in text or text.count(":") > 2


def _covered(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Begins and ends of the stretches that spans cover, in order."""
    begins: list[int] = []
    ends: list[int] = []
    for begin, end in sorted(spans):
        if ends and begin < ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            begins.append(begin)
            ends.append(end)
    return begins, ends


def _found(text: str | None) -> list[dict]:
    """Seeds and looser candidates of a text, each with the words before it."""
    if not text or not _may_hold_any(text):
        return []
    spans = [(*s, True) for s in exact_spans(text)]
    begins, ends = _covered(s[1:3] for s in spans)
    for kind, loose in _LOOSE.items():
        if kind == "email" and not ("@" in text or "at)" in text or "at]" in text):
            continue
        for m in loose.finditer(text):
            after = bisect_right(ends, m.start())
            if after == len(begins) or m.end() <= begins[after]:
                spans.append((kind, *m.span(), False))
    return [{"kind": kind, "start": begin, "end": end, "value": text[begin:end],
             "pattern": " ".join(_CONTEXT.findall(text[max(0, begin - 60):begin].lower())[-2:]), "seed": seed}
            for kind, begin, end, seed in spans]


def by_kind(spans: Column) -> Column:
    """Spans in the order of ``KINDS``, then by start."""
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("at"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.transform(keyed, lambda s: F.struct(*(s[n].alias(n) for n in SPAN.names)))


def confident_patterns(found: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE,
                       min_seeds: int = MIN_SEEDS) -> DataFrame:
    """``pattern`` and ``kind`` of the patterns that announce one kind of identifier.

    ``found`` has ``kind``, ``value``, ``pattern`` and ``seed`` of all
    identifiers; those without words before them say nothing.
    """
    edges = stored(found.where("pattern != ''").groupBy("pattern", "value", "kind").agg(F.max("seed").alias("seed")),
                   "pattern-graph")
    known = edges.where("seed").select("value", "kind").distinct().withColumn("score", F.lit(1.0))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    seeds = edges.where("seed").groupBy("pattern", "kind").agg(F.count("*").alias("seeds"))
    support = stored(seeds.where(F.col("seeds") >= min_seeds).join(sizes, "pattern"), "pattern-support")
    values = known
    for _ in range(rounds):
        patterns = (edges.join(values, ["value", "kind"]).groupBy("pattern", "kind").agg(F.sum("score").alias("score"))
                    .join(support, ["pattern", "kind"])
                    .select("pattern", "kind", (F.col("score") / F.col("n")).alias("score")))
        patterns = stored(patterns, "patterns")
        values = (edges.join(patterns, ["pattern", "kind"]).select("value", "kind", "score").union(known)
                  .groupBy("value", "kind").agg(F.max("score").alias("score")))
    return patterns.where(F.col("score") >= min_confidence).select("pattern", "kind")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS,
                   min_confidence: float = MIN_CONFIDENCE, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Per row: ``exact`` spans and those ``learned`` from their surroundings, by kind, then start.

    Places are code points, ends exclusive. Learned spans never overlap exact
    ones. Null and empty texts have none. Repeated rows come back repeated. A text is
    searched whole, in time that grows with its length. Other columns, whatever their
    names, are not read.
    """
    source = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("value", pa.string()), ("pattern", pa.string()), ("seed", pa.bool_())]))
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(_found, batch.column("text").to_pylist()), kind)],
                names=[id_col, "found"])

    schema = T.StructType([source.schema[0], T.StructField("found", T.ArrayType(FOUND))])
    rows = stored(source.mapInArrow(find, schema).withColumn("row", F.monotonically_increasing_id()), "identifiers")
    each = rows.where(F.size("found") > 0).select("row", F.inline("found"))
    patterns = confident_patterns(each, rounds, min_confidence, min_seeds)
    learned = (each.where("not seed").join(patterns, ["pattern", "kind"])
               .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned")))

    return rows.join(learned, "row", "left").select(
        id_col, by_kind(F.filter("found", lambda s: s["seed"])).alias("exact"),
        by_kind(F.coalesce("learned", F.array().cast(T.ArrayType(SPAN)))).alias("learned"))
