"""Text rules: title charset, Unicode stripping, id patterns and keyword matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles may hold only tab..carriage return, printable ASCII and Cyrillic
# U+0410..U+044F (А..я); anchored on the whole text (\z: no final newline).
TITLE_PATTERN = r"\A[\x09-\x0D\x20-\x7E\x{0410}-\x{044F}]+\z"

# A stored channel id: 'UC' then one or more ASCII letters, digits, '_' or '-'.
CHANNEL_ID_PATTERN = r"\AUC[A-Za-z0-9_-]+\z"

# Leading/trailing characters stripped from channel names: all Unicode white
# space (U+00A0 and U+3000 included) and the separators U+001C..U+001F.
_STRIP_CLASS = r"[\p{javaWhitespace}\p{Z}\x{0085}\x{001C}-\x{001F}]"
STRIP_PATTERN = rf"\A{_STRIP_CLASS}+|{_STRIP_CLASS}+\z"

# Topic words the daily search asks for.
SEARCH_TERMS = ["news", "health", "technology", "music", "movies", "anime", "sports",
                "education", "cosmetics", "travel", "cooking", "fitness", "vlog", "gaming"]


def title_is_clean(trimmed_title: Column) -> Column:
    """True when a (space-trimmed) title is non-empty and uses only permitted characters."""
    return F.coalesce(trimmed_title.rlike(TITLE_PATTERN), F.lit(False))


def strip_unicode(text: Column) -> Column:
    return F.regexp_replace(text, STRIP_PATTERN, "")


def is_valid_channel_id(channel_id: Column) -> Column:
    return F.coalesce(channel_id.rlike(CHANNEL_ID_PATTERN), F.lit(False))


def term_pattern(term: str) -> str:
    """Whole-word, case-insensitive match: no letter, digit or '_' of any script around it."""
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_]){term}(?![\p{{L}}\p{{N}}_])"


def any_term(title: Column, terms: list[str] | None = None) -> Column:
    """True when the title mentions at least one term as a whole word (one pattern for all)."""
    alternation = "|".join(terms or SEARCH_TERMS)
    return F.coalesce(title.rlike(term_pattern(f"(?:{alternation})")), F.lit(False))


def matched_terms(title: Column, terms: list[str] | None = None) -> Column:
    """The terms found in ``title``, once each, in the order of ``terms``."""
    terms = terms or SEARCH_TERMS
    hits = [F.when(F.coalesce(title.rlike(term_pattern(t)), F.lit(False)), F.lit(t)) for t in terms]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def title_words(title: Column) -> Column:
    """The different words of a title in lower case: its longest runs of letters and digits."""
    return F.array_distinct(F.array_remove(F.split(F.lower(title), r"[^\p{L}\p{N}]+"), ""))
