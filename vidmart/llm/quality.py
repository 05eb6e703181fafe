"""Quality rules for web text: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in a is that for it was as with be by on are this at from",
    "de": "der die das und in zu den von mit ist nicht ein eine auf für im dem sich als auch",
    "fr": "le la les de des et un une que qui est dans pour en du sur par pas au avec",
    "es": "el los las y del se por con no su al es una para lo como",
}
SYMBOLS = "#*$%&|<>"
_SPACE = "\t\n\x0b\x0c\r "
#: Words in a row that count as repeated if found twice.
RUN_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A text passes if ``metric`` (SQL over the counts) lies within the bounds; a null metric passes."""

    metric: str
    least: float | None = None
    most: float | None = None

    def failed(self) -> Column:
        value, bounds = F.expr(self.metric), []
        if self.least is not None:
            bounds.append(value < self.least)
        if self.most is not None:
            bounds.append(value > self.most)
        return F.coalesce(bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1], F.lit(False))


RULES = {
    "few_words": Rule("n_words", least=20),
    "repeated_runs": Rule("100 * n_repeat_words / n_words", most=30),
    "word_length": Rule("word_chars / n_words", least=2, most=15),
    "symbols": Rule("n_symbols / n_words", most=0.1),
    "stop_words": Rule("n_stop_words / n_words", least=0.05),
    "repeated_lines": Rule("n_dup_lines / n_lines", most=0.6),
}
#: The rules that decide alone, before the ratios are looked at.
BASE_RULES = ("few_words", "repeated_runs")


def _repeated_words(runs: str) -> Column:
    """Words inside runs found twice or more; ``runs`` has the sorted (hash, place) of each run."""
    same = F.filter(runs, lambda r, i: F.coalesce(F.get(runs, i - 1)["hash"] == r["hash"], F.lit(False))
                    | F.coalesce(F.get(runs, i + 1)["hash"] == r["hash"], F.lit(False)))
    return F.aggregate(
        F.array_sort(F.transform(same, lambda r: r["place"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, p: F.struct((seen["n"] + p + RUN_WORDS - F.greatest(p, seen["end"])).alias("n"),
                                 (p + RUN_WORDS).alias("end")),
        lambda seen: seen["n"])


def text_counts(docs: DataFrame, text_col: str = "text", language_col: str | None = None) -> DataFrame:
    """``docs`` with the counts the rules use: a struct ``counts`` beside all columns, in place of one so named.

    Words stand between white space, lines between newlines. A null text has none.
    Stop words of all languages count alike; in texts labelled with a language that
    has no list, such as ``ru`` or ``pt-BR``, their number is null.
    """
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    has_list = F.lit(True)
    if language_col:
        code = F.lower(F.regexp_extract(F.col(language_col).cast("string"), "^[A-Za-z]*", 0))
        has_list = F.coalesce(code.isin("", *STOP_WORDS), F.lit(True))
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, "[\t-\r ]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    runs = F.when(F.size("__hashes") >= RUN_WORDS, F.transform(
        F.sequence(F.lit(0), F.size("__hashes") - RUN_WORDS),
        lambda i: F.xxhash64(*(F.get("__hashes", i + k) for k in range(RUN_WORDS)))))
    repeats = F.size(F.array_distinct("__runs")) < F.size("__runs")
    placed = F.when(repeats, F.array_sort(F.transform(
        "__runs", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))))
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.translate(text, _SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_stop_words": F.when(has_list, F.size(F.filter("__words", lambda w: F.lower(w).isin(stop_words)))),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(_repeated_words("__placed"), F.lit(0)),
    }
    return (docs.select("*", words.alias("__words"), lines.alias("__lines"))
            .select("*", F.transform("__words", lambda w: F.xxhash64(w)).alias("__hashes"))
            .select("*", runs.alias("__runs")).select("*", placed.alias("__placed"))
            .select(*(c for c in docs.columns if c != "counts"), F.struct(*(c.cast("long").alias(n) for n, c in counts.items())).alias("counts")))


def quality_verdicts(docs: DataFrame, rules: dict[str, Rule] = RULES, text_col: str = "text",
                     language_col: str | None = None) -> DataFrame:
    """``docs`` with ``counts`` and ``failed_rules``, the names of the rules each text breaks.

    Null, empty and blank texts have no words and break the length rule only. With
    ``language_col``, the rule on stop words spares languages without a list of them;
    texts without a label are held to it. Texts are counted whole. Repeated rows come back repeated; columns of ``docs`` named
    like the results are replaced.
    """
    inside = {name: Rule(_qualified(rule.metric), rule.least, rule.most) for name, rule in rules.items()}
    failed = F.array_compact(F.array(*(F.when(rule.failed(), F.lit(name)) for name, rule in inside.items())))
    return text_counts(docs.drop("failed_rules"), text_col, language_col).select("*", failed.alias("failed_rules"))


def _qualified(metric: str) -> str:
    """The metric over the fields of ``counts``; a share of nothing is null."""
    over, slash, under = metric.partition(" / ")
    own = " ".join(f"counts.{w}" if w.isidentifier() else w for w in over.split())
    return f"({own}) / nullif(counts.{under}, 0)" if slash else own


def drop_low_quality(docs: DataFrame, rules: dict[str, Rule] = RULES, text_col: str = "text",
                     language_col: str | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, whose text breaks no rule, as ``quality_verdicts`` applies them."""
    language = F.col(language_col) if language_col else F.lit(None)
    docs = docs.select(F.struct("*").alias("__document"), F.col(text_col).alias("text"),
                       language.cast("string").alias("language"))
    # the optimizer would copy all counts into the filter, many times over; it doesn't move one past a row number
    found = quality_verdicts(docs, rules, language_col="language").withColumn("__row", F.monotonically_increasing_id())
    return found.where((F.size("failed_rules") == 0) & (F.col("__row") >= 0)).select("__document.*")
