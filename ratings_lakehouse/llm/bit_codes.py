"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

A vector is taken relative to a centre, rotated at random into a longer space
and cut to the signs there. The signs and three numbers estimate its inner
product with any query, with an error that hardly ever exceeds a known bound.
Queries pass over the codes of all vectors, and only a vector whose bound
reaches a query's nearest ones so far is compared in full.

Vectors and their codes are stored in blocks of bounded size. Blocks of codes
meet blocks of queries in a grid of tasks, each of which keeps no more than the
nearest vectors of its own queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored
from ratings_lakehouse.workspace import cluster_parallelism

#: Vectors in a block at most, and queries in a block at most.
BLOCK = 4_096
QUERIES = 1_024
#: Blocks of vectors, and of queries, that one task compares at most.
LANE = 64
#: Vectors that the centre is taken from.
CENTRE_ROWS = 10_000
#: Rounding errors of estimates, relative to the lengths of the two vectors.
SLACK = 1e-5


def rotation(size: int, bits: int) -> np.ndarray:
    """A fixed random rotation of vectors of this size into a space of `bits` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(20_250_711).standard_normal((bits, size)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of each vector, and the numbers that turn them into inner products.

    These are the factor of the signs' inner product with a rotated query, the
    error to expect for a query of length one, and the vector's own length.
    """
    bits = turn.shape[1]
    rest = vectors - centre
    length = np.linalg.norm(rest, axis=1)
    turned = rest @ turn
    # How well the signs point the vector's way: 1 is exactly.
    along = np.abs(turned).sum(axis=1) / np.sqrt(bits) / np.where(length > 0, length, 1)
    along = np.where(length > 0, np.clip(along, 1e-6, 1), 1)
    factor = length / along / np.sqrt(bits)
    error = length * np.sqrt(1 - along**2) / along / np.sqrt(max(1, bits - 1))
    return np.packbits(turned > 0, axis=1), np.stack([factor, error, np.linalg.norm(vectors, axis=1)], axis=1).astype(np.float32)


class Nearest:
    """The k nearest vectors so far of each query of a block."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.score, self.least = np.zeros(0), np.full(queries, -np.inf)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.concatenate([self.query, query]), np.concatenate([self.id, ids]), np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query = order[rank < self.k], query[rank < self.k]
        self.query, self.id, self.score = query, ids[order], score[order]
        full = np.flatnonzero(rank[rank < self.k] == self.k - 1)
        self.least[self.query[full]] = self.score[full]


def search_block(near: Nearest, queries: tuple[np.ndarray, np.ndarray], block: tuple, centre: np.ndarray, turn: np.ndarray, sure: float) -> int:
    """Compare a block of queries (numbers, vectors) with a block of vectors (numbers, ids, vectors, signs, measures).

    Returns how many vectors were compared in full.
    """
    (own, asked), (numbers, ids, vectors, signs, measures) = queries, block
    factor, error, length = measures.T
    size = np.linalg.norm(asked, axis=1)
    signs = np.unpackbits(signs, axis=1, count=turn.shape[1]).astype(np.float32) * 2 - 1
    guess = (asked @ turn).astype(np.float32) @ signs.T * factor + (asked @ centre).astype(np.float32)[:, None]
    spread = size.astype(np.float32)[:, None] * (sure * error + SLACK * (length + np.linalg.norm(centre)))
    least = near.least
    if len(ids) > near.k and np.isinf(least).any():
        # Without enough vectors yet, those that are surely near set the mark; a query may meet itself among them.
        least = np.maximum(least, np.partition(guess - spread, -near.k - 1, axis=1)[:, -near.k - 1])
    query, vector = np.nonzero(guess + spread >= least[:, None])
    other = own[query] != numbers[vector]
    query, vector = query[other], vector[other]
    for at in range(0, len(query), 1 << 18):
        part = slice(at, at + (1 << 18))
        near.add(query[part], ids[vector[part]], (asked[query[part]] * vectors[vector[part]]).sum(axis=1))
    return len(query)


def _dense(rows: pa.Array, size: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(rows.offsets.to_numpy())
    values, dense = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.zeros((len(rows), size))
    dense[np.repeat(np.arange(len(rows)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return dense


def _blobs(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays]


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, *, k: int = 20, bits: int | None = None, sure: float = 3.0) -> DataFrame:
    """Find for each query among vectors (vec_id, embedding) the k others with the largest inner product, in double precision.

    is_query is a condition on vectors that picks the queries. Returns
    query_id, rank (from 1), vec_id and score, nearest first, ties by the
    smaller vec_id. Codes have `bits` bits, by default four for each component
    and 256 at least. Errors of more than `sure` times the expected one are not
    reckoned with, so a neighbour is missed about once in a thousand times at
    the default.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, take no part, nor do rows without vec_id. A shorter vector
    counts as ending in zeros. Rows that repeat an id are vectors of their own,
    so they find each other; their queries give results of their own.
    """
    usable = F.expr("vec_id is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) != double('infinity'))")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = rows.agg(F.max(F.size("v"))).first()[0]
    result = "query bigint, query_id bigint, vec_id bigint, score double"
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = rows.select("v").limit(CENTRE_ROWS).toArrow()["v"].combine_chunks()
    centre, turn = _dense(sample, size).mean(axis=0), rotation(size, bits or max(256, 4 * size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                dense = _dense(part["v"], size)
                codes = encode(dense, centre, turn)
                blobs = _blobs(part["id"].to_numpy(), dense, *codes, part["asks"].to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *blobs], ["block", "ids", "vectors", "signs", "measures", "asks"])
                block += BLOCK

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(_blobs(*(np.concatenate(c) for c in zip(*held))), ["own", "own_ids", "asked"])

        for found in batches:
            for block, ids, dense, asks in zip(*(c.to_pylist() for c in found.columns)):
                picked = np.flatnonzero(np.frombuffer(asks, dtype=bool))
                for at in range(0, len(picked), QUERIES):
                    some = picked[at : at + QUERIES]
                    if count + len(some) > QUERIES:
                        yield batch()
                        held, count = [], 0
                    held.append((block + some, np.frombuffer(ids, dtype=np.int64)[some], np.frombuffer(dense).reshape(-1, size)[some]))
                    count += len(some)
        if count:
            yield batch()

    blocks = stored(spark, rows.mapInArrow(index, "block bigint, ids binary, vectors binary, signs binary, measures binary, asks binary"), "coded-vectors")
    asked = blocks.select("block", "ids", "vectors", "asks").mapInArrow(ask, "own binary, own_ids binary, asked binary")
    asked = stored(spark, asked.withColumn("ask", F.monotonically_increasing_id()), "asked-vectors")
    n_blocks, n_asked = blocks.count(), asked.count()
    # A grid of tasks: a lane of vectors against a group of queries.
    groups = max(1, -(-n_asked // LANE))
    lanes = min(n_blocks, max(1, -(-n_blocks // LANE), 2 * cluster_parallelism(spark) // groups))
    left = blocks.drop("asks").withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes))).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = asked.withColumn("group", F.pmod(F.xxhash64("ask"), F.lit(groups)).cast("int")).withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    met = left.repartition(lanes * groups, "lane", "group").join(right, ["lane", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[np.ndarray, np.ndarray, Nearest]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for own, own_ids, near in kept.values():
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own[near.query], own_ids[near.query], near.id, near.score)], ["query", "query_id", "vec_id", "score"])
            kept.clear()

        for batch in batches:
            for ask, own, own_ids, asked, block, ids, dense, signs, measures in zip(*(c.to_pylist() for c in batch.columns)):
                if ask not in kept:
                    if len(kept) == LANE:
                        yield from flush()
                    own = np.frombuffer(own, dtype=np.int64)
                    kept[ask] = own, np.frombuffer(own_ids, dtype=np.int64), Nearest(len(own), k)
                ids, measures = np.frombuffer(ids, dtype=np.int64), np.frombuffer(measures, dtype=np.float32).reshape(-1, 3)
                there = block + np.arange(len(ids)), ids, np.frombuffer(dense).reshape(-1, size), np.frombuffer(signs, dtype=np.uint8).reshape(len(ids), -1), measures
                search_block(kept[ask][2], (kept[ask][0], np.frombuffer(asked).reshape(-1, size)), there, centre, turn, sure)
        yield from flush()

    found = met.select("ask", "own", "own_ids", "asked", "block", "ids", "vectors", "signs", "measures").mapInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
