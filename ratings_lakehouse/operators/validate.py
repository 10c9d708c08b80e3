"""Rating validation: the range rule and the reason a row fails it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_lakehouse.config import MAX_VALID_RATING, MIN_VALID_RATING


def valid_rating(c: str = "rating", lo: float = MIN_VALID_RATING, hi: float = MAX_VALID_RATING) -> Column:
    """Inclusive range rule. NULL and NaN fail (NaN sorts above every number)."""
    col = F.col(c)
    return F.coalesce(col.between(F.lit(lo), F.lit(hi)), F.lit(False))


def keep_valid(df: DataFrame, c: str = "rating") -> DataFrame:
    return df.where(F.col(c).between(F.lit(MIN_VALID_RATING), F.lit(MAX_VALID_RATING)))


def reject_reason(c: str = "rating") -> Column:
    """missing, not_a_number or out_of_range; NULL for a valid rating."""
    col = F.col(c)
    return (
        F.when(col.isNull(), F.lit("missing"))
        .when(F.isnan(col), F.lit("not_a_number"))
        .when(~col.between(F.lit(MIN_VALID_RATING), F.lit(MAX_VALID_RATING)), F.lit("out_of_range"))
    )
