"""Typing and normalisation expressions, all built from Spark's own functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A plain decimal number with at most two fraction digits, sign allowed, no grouping.
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"
# A decimal or exponent number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_NUMBER_PATTERN = r"^[+-]?(nan|inf)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when a RAW text value stands for a missing value: NULL, '' or the text 'NULL'."""
    c = _col(c)
    return c.isNull() | c.isin("", "NULL")


def nullify(c: Column | str) -> Column:
    """The text unchanged, or NULL when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strict_date(c: Column | str) -> Column:
    """Trimmed text as a date when it is a real yyyy-MM-dd date, else NULL.

    The pattern fixes the shape, and the cast rejects impossible dates such as
    2026-13-45 (a cast is much cheaper than a pattern-driven parse).
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def strict_timestamp(c: Column | str) -> Column:
    """Trimmed yyyy-MM-dd HH:mm:ss text, with a space or T, as timestamp_ntz; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def money(c: Column | str) -> Column:
    """Trimmed text as decimal(18,2) when it is a plain number with at most two decimals."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("decimal(18,2)"))


def numeric_kind(c: Column | str) -> Column:
    """BLANK, NUMBER or TEXT for a money-like field, as the row contract reads it."""
    raw = _col(c)
    t = F.trim(raw)
    return (
        F.when(raw.isNull() | (t == ""), F.lit("BLANK"))
        .when(t.rlike(NUMBER_PATTERN) | F.lower(t).rlike(SPECIAL_NUMBER_PATTERN), F.lit("NUMBER"))
        .otherwise(F.lit("TEXT"))
    )


def numeric_value(c: Column | str) -> Column:
    """The double value of a NUMBER field (NaN and signed infinity included), else NULL."""
    t = F.trim(_col(c))
    low = F.lower(t)
    negative = F.substring(low, 1, 1) == "-"
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(low.rlike(r"^[+-]?inf$"),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def feed_of(path: Column | str) -> Column:
    """The landing folder (feed) of a file name such as landing/<feed>/claims_x.csv."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def first_listed(names: Column | str) -> Column:
    """First name of a comma-separated file list."""
    return F.element_at(F.split(_col(names), ","), 1)
