"""Typing of raw CSV text into numbers.

Raw exports carry every value as text. These column expressions decide, with
one regular expression per type, whether a text value is a well-formed number,
and type it only then. Everything stays a built-in Spark expression, so the
work runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII decimal digits: the only integer form accepted.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Not-a-number, spelled in any letter case.
NAN_TEXT = r"^(?i)nan\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with surrounding spaces removed; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True for text that is empty or only spaces; NULL stays NULL."""
    return F.trim(_col(c)) == ""


def integer_from_text(c: str | Column) -> Column:
    """BIGINT for an optional sign and decimal digits after trimming, else NULL.

    Out-of-range digit strings also give NULL, never an error.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def rating_from_text(c: str | Column) -> Column:
    """DOUBLE for a decimal number or NaN (any case) after trimming, else NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(t.rlike(NAN_TEXT), F.lit(float("nan")))
    )


def integer_text_fails(c: str | Column) -> Column:
    """True when the trimmed text is present but not an integer."""
    t = F.trim(_col(c))
    return F.coalesce((t != "") & ~t.rlike(INTEGER_TEXT), F.lit(False))


def rating_text_fails(c: str | Column) -> Column:
    """True when the trimmed text is present but neither a decimal number nor NaN."""
    t = F.trim(_col(c))
    return F.coalesce(
        (t != "") & ~t.rlike(DECIMAL_TEXT) & ~t.rlike(NAN_TEXT), F.lit(False)
    )
