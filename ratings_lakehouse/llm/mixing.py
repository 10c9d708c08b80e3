"""Mix sources to target weights by balanced sampling with the cube method.

Every document has an expected number of copies, its source's target over its
source's size. Whole copies are certain. The remaining fractions are moved,
three documents at a time, along the one direction that changes neither the
words nor the documents expected of the source, until each is 0 or 1. A source
is worked in blocks; the two fractions at most that a block leaves go up to the
next level of blocks, and the last two of a source are the landing problem.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored, with_positions

#: Documents settled together in one block.
BLOCK = 4_096
#: Times the median length from which a document is settled against all others.
LONG = 4
_NEAR = 1e-9


def word_count(text: Column) -> Column:
    """Number of words of a text between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _move(chance: np.ndarray, step: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move chances along a direction, up or down, until one is 0 or 1; the expected chances stay."""
    chance, step = chance[step != 0], step[step != 0]
    room_up = np.where(step > 0, 1 - chance, chance) / np.abs(step)
    room_down = np.where(step > 0, chance, 1 - chance) / np.abs(step)
    up, down = room_up.min(), room_down.min()
    moved = chance + (up if random.random() * (up + down) < down else -down) * step
    return np.where(moved < _NEAR, 0.0, np.where(moved > 1 - _NEAR, 1.0, moved))


def settle(sizes: Sequence[float], chances: Sequence[float], *, land: bool, seed: int | Sequence[int]) -> np.ndarray:
    """Turn chances into 0 or 1 with equal sums of chance and of size times chance.

    At most two chances stay open unless land is true; landing gives up the
    number of documents first and the words last. Documents much longer than
    most go first, against all shorter ones together; the others go by threes.
    So what is left to land is short.
    """
    random = np.random.default_rng(seed)
    out, sizes = np.array(chances, dtype=float), np.asarray(sizes, dtype=float)
    is_open = lambda at: at[(out[at] > 0) & (out[at] < 1)]

    def move(at: np.ndarray, step: np.ndarray) -> None:
        out[at[step != 0]] = _move(out[at], step, random)

    order = is_open(np.argsort(-sizes, kind="stable"))
    long = np.count_nonzero(sizes[order] > LONG * np.median(sizes[order])) if len(order) else 0
    for k in range(long):
        while 0 < out[order[k]] < 1:
            rest = is_open(order[k + 1 :])
            words = sizes[rest]
            sums = np.array([[len(rest), words.sum()], [words.sum(), (words**2).sum()]])
            if len(rest) < 3 or np.linalg.matrix_rank(sums) < 2:
                break
            level, slope = np.linalg.solve(sums, [-1.0, -sizes[order[k]]])
            move(np.append(order[k], rest), np.append(1.0, level + slope * words))
    left = np.zeros(0, dtype=int)
    for i in is_open(order):
        left = np.append(left, i)
        if len(left) == 3:
            a, b, c = sizes[left]
            move(left, np.array([b - c, c - a, a - b]) if not a == b == c else np.array([1.0, -1.0, 0.0]))
            left = is_open(left)
    if land and len(left) == 2:
        a, b = sizes[left]
        move(left, np.array([b, -a]) if a or b else np.array([1.0, -1.0]))
        left = is_open(left)
    if land:
        out[left] = random.random(len(left)) < out[left]
    return out


def source_targets(spark: SparkSession, sources: DataFrame, *, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """sources (source, source_size) with the target size of each.

    Sources ordered by name, null last, take the weights in turn. They share
    `share` times the size of all by weight, but none gets more than `most`
    times its own size; what is over goes to the others by weight.
    """
    ranked = with_positions(spark, sources, [F.col("source").asc_nulls_last()], "sources")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = stored(spark, ranked.select("source", "source_size", weight.alias("weight")), "weighted-sources")
    limit = F.col("source_size") * float(most)
    whole = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # the level only rises, and ends when it fills no further source
        now = ranked.agg(
            F.count(F.when(F.col("weight") * level >= limit, 1)), F.sum(F.when(F.col("weight") * level >= limit, limit)), F.sum(F.when(F.col("weight") * level < limit, F.col("weight")))
        ).first()
        if now[0] == full or not now[2]:
            break
        full = now[0]
        level = (share * whole - (now[1] or 0)) / now[2]
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def mixed(spark: SparkSession, docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of docs (doc_id, text, source).

    Returns one row per row of docs: doc_id, source, size (words), source_size,
    target (both of the source), copies, taken (size times copies) and row_key,
    a hash of the row. Rows equal in doc_id, source and text are taken equally
    often. Null texts have size 0, and a null source is a source of its own. A
    source without words has target 0 and none of its documents is taken. The
    same input gives the same mix, however it is partitioned.
    """
    key = F.xxhash64("doc_id", F.coalesce("source", F.lit("\0")), "text").alias("row_key")
    sized = docs.select(key, "doc_id", "source", word_count(F.col("text")).alias("size"))
    units = stored(spark, sized.groupBy("row_key", "doc_id", "source", "size").agg(F.count("*").alias("rows")), "sized-documents")
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).cast("long").alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(spark, sources.select("source", "source_size"), weights=weights, share=share, most=most)
    named = stored(spark, targets.join(sources.select(F.col("source").alias("s"), "units"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "targets").withColumnRenamed("source", "of")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(expected + _NEAR)
    left = expected - whole
    level = units.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of").select(
        "*", whole.alias("whole"), F.when(left > _NEAR, left).otherwise(0.0).alias("chance"), F.ceil(F.col("units") / BLOCK).alias("blocks")
    )
    layout = level.schema
    settled, depth = None, 0
    while True:
        now = seed + depth
        block = F.pmod(F.xxhash64("row_key", F.lit(now)), "blocks")

        def settle_block(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("row_key", ignore_index=True)
            words = rows["size"].to_numpy() * rows["rows"].to_numpy()
            own = (now, int(rows["row_key"].iloc[0]) & 0xFFFF_FFFF)
            rows["chance"] = settle(words, rows["chance"], land=bool(rows["blocks"].iloc[0] <= 1), seed=own)
            return rows.drop(columns="block")

        done = stored(spark, level.withColumn("block", block).groupBy("source", "block").applyInPandas(settle_block, layout), "settled")
        is_settled = F.col("chance").isin(0.0, 1.0)
        settled = done.where(is_settled) if settled is None else settled.unionByName(done.where(is_settled))
        level, depth = done.where(~is_settled), depth + 1
        if level.isEmpty():
            break
        level = level.withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK))
    copies = (F.col("whole") + F.col("chance")).cast("long")
    every = settled.withColumn("each", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return every.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"), "row_key")


def take_mix(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it takes them; columns unchanged."""
    taken = stored(spark, mixed(spark, docs, **options).where("copies > 0").select(F.col("row_key").alias("key"), "copies").distinct(), "mix")
    key = F.xxhash64("doc_id", F.coalesce("source", F.lit("\0")), "text")
    both = docs.select(F.struct("*").alias("row"), key.alias("key")).join(taken.hint("shuffle_hash"), "key")
    return both.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
