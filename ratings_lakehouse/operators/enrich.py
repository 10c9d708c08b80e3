"""Attaching dimension attributes to facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash values over which facts with a NULL key are spread before the join.
SPREAD = 4096


def enrich_left_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Many-to-one left equi-join: every fact stays once, unmatched facts get NULLs.

    The dimension is cut to its keys and attributes first. It must hold one
    row per key, or facts would be multiplied. No join strategy is forced: the
    planner broadcasts the dimension only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (with AQE, measured at run time),
    and otherwise sort-merges, splitting a skewed key when AQE skew handling
    is on.

    A fact with a NULL key can match nothing. NULL is one hash key, so a
    shuffle would send all such facts to one task; instead they get a join
    key flagged as unmatched and spread over many hash values, in the same
    single scan of the facts.
    """
    keys, attributes = list(keys), list(attributes)
    has_key = None
    for k in keys:
        cond = F.col(k).isNotNull()
        has_key = cond if has_key is None else has_key & cond
    others = [c for c in facts.columns if c not in keys] or keys
    spread = F.pmod(F.xxhash64(others[0]), F.lit(SPREAD))  # one column, so that the rest can be pruned
    fact_key = F.when(has_key, F.struct(F.lit(False).alias("unmatched"), *[F.col(k) for k in keys])).otherwise(
        F.struct(F.lit(True).alias("unmatched"),
                 *[spread.cast(facts.schema[k].dataType).alias(k) for k in keys])
    )
    dim_key = F.struct(F.lit(False).alias("unmatched"), *[F.col(k) for k in keys])
    dim = dimension.select(dim_key.alias("_join_key"), *attributes)
    joined = facts.withColumn("_join_key", fact_key).join(dim, on="_join_key", how="left")
    return joined.select(*keys, *[c for c in facts.columns if c not in keys], *attributes)
