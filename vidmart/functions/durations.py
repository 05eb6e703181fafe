"""ISO 8601 duration parsing and display formats.

Parsing is deliberately lenient, matching how stored durations have always been
read: each of D, H, M and S takes the first run of digits directly before that
upper-case letter anywhere in the text. 'T', years, weeks, fractions and
lower-case letters are ignored, so ``P1M`` is 60 seconds and ``PT1.5S`` is 5.
A run too large for a 32-bit integer counts as 0, as do null and ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Seconds per unit letter.
UNIT_SECONDS = {"D": 86400, "H": 3600, "M": 60, "S": 1}

# Length categories: upper bound in seconds (exclusive) and label; 1800 s and
# longer get no label.
DURATION_CATEGORIES = [
    (60, "Shorts (<1 мин)"),
    (300, "Clips (1-5 мин)"),
    (600, "Standarts (5-10 мин)"),
    (1800, "Longs (10-30 мин)"),
]

FORMAT_MODES = ("seconds", "minutes", "human", "human_short", "hours", "hours_minutes", "category")


INT_MAX = 2147483647


def _unit(text: Column, letter: str) -> Column:
    """The unit's digit run as a long; 0 when absent or above the 32-bit range.

    A run of up to 18 digits always fits a long, so it is cast directly; only
    longer runs (leading zeros or overflow) take the slower checked cast.
    """
    digits = F.regexp_extract(text, rf"(\d+){letter}", 1)
    n = F.length(digits)
    value = (F.when(n == 0, F.lit(0).cast("long"))
             .when(n <= 18, digits.cast("long"))
             .otherwise(digits.try_cast("long")))
    return F.when(value <= INT_MAX, value).otherwise(F.lit(0).cast("long"))


def duration_seconds(text: Column) -> Column:
    """Whole seconds of a duration text by the lenient rule (bigint, never null)."""
    total = None
    for letter, mult in UNIT_SECONDS.items():
        part = _unit(text, letter) * F.lit(mult).cast("long")
        total = part if total is None else total + part
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(total)



def _round_half_even(x: Column, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def minutes(s: Column) -> Column:
    return _round_half_even(s.cast("double") / 60.0, 2)


def hours(s: Column) -> Column:
    return _round_half_even(s.cast("double") / 3600.0, 2)


def hours_one_decimal(s: Column) -> Column:
    return _round_half_even(s.cast("double") / 3600.0, 1)


def human(s: Column) -> Column:
    """'H:MM:SS' from one hour on, otherwise 'M:SS'; null stays null."""
    h, m, sec = F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= 3600, F.format_string("%d:%02d:%02d", h, m, sec))
            .otherwise(F.format_string("%d:%02d", F.floor(s / 60), sec)))


def human_short(s: Column) -> Column:
    """'Hh Mm' from one hour on, 'Mm Ss' from one minute on, otherwise 'Ss'."""
    h, m, sec = F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s >= 3600, F.format_string("%dh %dm", h, m))
            .when(s >= 60, F.format_string("%dm %ds", F.floor(s / 60), sec))
            .otherwise(F.format_string("%ds", sec)))


def duration_category(s: Column) -> Column:
    expr = None
    for bound, label in DURATION_CATEGORIES:
        expr = (F.when(s < bound, F.lit(label)) if expr is None
                else expr.when(s < bound, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def formatted_duration(s: Column, mode: str = "seconds") -> Column:
    """One display mode; an unknown mode returns the seconds unchanged."""
    return {
        "minutes": minutes,
        "human": human,
        "human_short": human_short,
        "hours": hours,
        "hours_minutes": hours_one_decimal,
        "category": duration_category,
    }.get(mode, lambda x: x)(s)




def with_all_formats(df: DataFrame, col: str = "duration_seconds") -> DataFrame:
    s = F.col(col)
    return df.select(
        "*",
        minutes(s).alias("minutes"),
        hours(s).alias("hours"),
        hours_one_decimal(s).alias("hours_minutes"),
        human(s).alias("human"),
        human_short(s).alias("human_short"),
        duration_category(s).alias("duration_category"),
    )
