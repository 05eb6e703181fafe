"""Chat formatting of messages made of typed content parts, with built-in functions only.

A visitor turns a message's parts into one text by their types: text is escaped, an
attachment becomes a numbered placeholder. The parts join in order, its attachments
are listed with the tokens each will take, and the turns of a conversation form
one string with a loss mask over what the assistant says.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A message's content. ``units`` is an attachment's size: image patches, audio frames or document pages.
PARTS = "array<struct<type: string, text: string, ref: string, units: bigint>>"

TURN, BODY, END = "<|turn|>", "\n", "<|end|>"
#: Strings with a meaning to a template or a tokenizer; inside texts they are escaped.
CONTROL = (TURN, END, "<|image:", "<|audio:", "<|document:", "<|unknown:", "<|startoftext|>", "<|endoftext|>",
           "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_RESTS = "|".join(sorted(re.escape(c[1:]) for c in CONTROL))


def escape(text: Column) -> Column:
    """Break every control string with a backslash behind its first character (one more if it has some)."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{_RESTS}))", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{_RESTS}))", "$1")


class PartVisitor:
    """Text and token count for each type of part.

    ``tokens_per_unit`` gives the tokens that one unit of an attachment expands
    to. Parts of a type without an entry are kept as ``unknown`` placeholders
    that take no tokens.
    """

    def __init__(self, tokens_per_unit: dict[str, int] | None = None):
        self.tokens_per_unit = tokens_per_unit or {"image": 1, "audio": 2, "document": 600}

    def visit(self, parts: Column) -> Column:
        """The parts as one text; placeholders count the parts from 0.

        Neighbouring texts are joined before they are escaped, as two of them can
        form a control string together.
        """
        pieces = F.transform(parts, lambda part, number: F.struct(
            self._by_type(part, lambda: F.coalesce(part["text"], F.lit("")), lambda _: F.lit(None).cast("string"))
            .alias("text"),
            self._by_type(part, lambda: F.lit(None).cast("string"), lambda kind: F.concat(
                F.lit(f"<|{kind}:"), number.cast("string"), F.lit("|>"))).alias("placeholder")))
        return F.aggregate(
            pieces, F.struct(F.lit("").alias("done"), F.lit("").alias("text")),
            lambda seen, piece: F.when(piece["placeholder"].isNull(), F.struct(
                seen["done"].alias("done"), F.concat(seen["text"], piece["text"]).alias("text"))).otherwise(F.struct(
                    F.concat(seen["done"], escape(seen["text"]), piece["placeholder"]).alias("done"),
                    F.lit("").alias("text"))),
            lambda seen: F.concat(seen["done"], escape(seen["text"])))

    def tokens(self, part: Column) -> Column:
        """Tokens an attachment expands to; null for text."""
        return self._by_type(part, lambda: F.lit(None).cast("long"), lambda kind: (
            F.coalesce(part["units"], F.lit(0)) * self.tokens_per_unit.get(kind, 0)).cast("long"))

    def _by_type(self, part: Column, text: Callable[[], Column], attachment: Callable[[str], Column]) -> Column:
        chosen = F.when(F.coalesce(part["type"], F.lit("text")) == "text", text())
        for kind in self.tokens_per_unit:
            chosen = chosen.when(part["type"] == kind, attachment(kind))
        return chosen.otherwise(attachment("unknown"))


def format_conversations(messages: DataFrame, visitor: PartVisitor | None = None, id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", parts_col: str = "parts",
                         learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_mask``, ``attachments``.

    ``loss_mask`` has the first character and length of each text to learn from,
    ``attachments`` the turn, part number, type, reference and expanded tokens of
    each placeholder in order. Turns go by ``turn_col``, nulls first, then by role
    and content, so that ties and repeated rows, which all stay, have one order. A
    null role is an empty one; a null text or content is an empty one. Other
    columns are not read.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce(F.col(parts_col).cast(PARTS), F.array().cast(PARTS))
    role = F.coalesce(F.col(role_col), F.lit(""))
    content = visitor.visit(parts)
    head = F.concat(F.lit(TURN), escape(F.regexp_replace(role, "\n", " ")), F.lit(BODY))
    attachments = F.filter(F.transform(parts, lambda p, i: F.struct(
        F.col(turn_col).alias("turn"), i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"),
        visitor.tokens(p).alias("tokens"))), lambda a: a["tokens"].isNotNull())
    turns = messages.select(F.col(id_col), F.col(turn_col).alias("turn"), role.alias("role"), head.alias("head"),
                            content.alias("content"), attachments.alias("attachments"))
    order = Window.partitionBy(id_col).orderBy("turn", "role", "content")
    size = F.length("head") + F.length("content") + len(END)
    placed = turns.select(
        "*", F.row_number().over(order).alias("place"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size + F.length("head")).alias("start"))
    rows = F.array_sort(F.collect_list(F.struct("place", "role", "start", "head", "content", "attachments")))
    return placed.groupBy(id_col).agg(rows.alias("rows")).select(
        id_col,
        F.array_join(F.transform("rows", lambda r: F.concat(r["head"], r["content"], F.lit(END))), "")
        .alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["role"] == learn_from), lambda r: F.struct(
            r["start"].alias("start"), F.length(r["content"]).cast("long").alias("length"))).alias("loss_mask"),
        F.flatten("rows.attachments").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back: role and content of each, unescaped."""
    turns = F.filter(F.split(formatted, re.escape(END)), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 1 << 30), BODY, 1)).alias("role"),
        unescape(F.regexp_replace(t, r"\A[^\n]*\n", "")).alias("content")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(
        F.substr(formatted, (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")


def digest_conversations(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted conversations, all read back from the formatted text and its mask."""
    turns, learned = F.col("turns"), F.col("learned")
    return formatted.select("*", read_turns(F.col("formatted")).alias("turns"),
                            read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned")).select(
        id_col, F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "attachments")
