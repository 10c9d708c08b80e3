"""Exact averages and percentages with half-up rounding.

Averages are published rounded half-up to 4 decimals. Summing doubles and
rounding the quotient can land on the wrong side of a tie (a mean of 0.53375
may come out as 0.53374999...), so ratings are summed as whole micro-units
(BIGINT) and the rounded mean is taken with integer division. Partial sums and
counts are mergeable, which is what lets incremental and streaming gold keep
exact averages without re-reading old ratings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings are carried at this resolution when summed: 1 unit = 0.000001 stars.
MICRO = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micro(value: str | Column) -> Column:
    """A non-negative double as whole micro-units (nearest), as BIGINT."""
    return F.floor(_col(value) * MICRO + 0.5).cast("bigint")


def mean_half_up(micro_sum: str | Column, count: str | Column, scale: int = 4) -> Column:
    """Mean of values summed in micro-units, rounded half-up to ``scale`` decimals.

    Exact for non-negative sums; NULL when ``count`` is 0 or NULL.
    """
    s, n = _col(micro_sum).cast("long"), _col(count).cast("long")
    unit = MICRO // (10**scale)  # micro-units per last published digit
    num = s * 2 + n * unit
    den = F.when(n > 0, n * (2 * unit))
    # floor(num / den) in integers: num - pmod(num, den) divides exactly.
    k = F.round((num - F.pmod(num, den)) / den).cast("long")
    return F.when(n > 0, k / (10**scale))


def round_half_up(value: str | Column, scale: int) -> Column:
    """Spark's ``round``, which rounds half-up on the value's decimal form."""
    return F.round(_col(value), scale)


def percent_half_up(part: str | Column, whole: str | Column, scale: int = 6) -> Column:
    """100 * part / whole rounded half-up to ``scale`` decimals; NULL when whole is 0.

    Computed in decimal arithmetic, so ties are decided on the exact quotient.
    """
    p = _col(part).cast("decimal(38,0)")
    w = _col(whole).cast("decimal(38,0)")
    q = F.try_divide(p * F.lit(100), F.when(w != 0, w))
    return F.round(q, scale).cast("double")
