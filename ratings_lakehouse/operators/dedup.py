"""Keeping one row per key with a deterministic choice of survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_smallest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """One row per key (NULL is one key): the row with the smallest ``order_by`` tuple.

    Strings compare by Unicode code point and NULL sorts first. ``min`` over a
    struct is an ordinary aggregate, so it is combined map-side before the
    shuffle and a hot key costs one partial row per task, not one task.
    """
    keys, order_by = list(keys), list(order_by)
    winner = F.min(F.struct(*[F.col(c) for c in order_by])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_by])
