"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

A fingerprint is the bitwise majority over the XXH64 hashes of a text's
shingles. Fingerprints within the radius are found through bit masks: each bit
has a non-zero number below 2^(radius + 1), and mask v keeps the bits whose
number has odd overlap with v. However radius bits are chosen, some v overlaps
evenly with all of them, so any two fingerprints within the radius agree under
at least one of the 2^(radius + 1) - 1 masks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.graph import connected_components
from ratings_lakehouse.llm.store import stored

SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 65_536


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 if it has no words.

    Bit i is set if it is set in more than half of the shingle hashes, repeats
    counted. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text of a column as a long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any radius bits are all outside at least one of them."""
    top = 2 ** (radius + 1)
    masks = [sum(1 << bit for bit in range(64) if (v & (bit % (top - 1) + 1)).bit_count() % 2) for v in range(1, top)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprints(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints that steps of at most radius bits connect.

    prints has one distinct fingerprint per row. Those that share a masked value
    with another are compared through the values halfway: two fingerprints are
    within the radius if and only if they meet in a value that one reaches by
    flipping half the radius (rounded up) and the other by the rest. A
    value's fingerprints are linked to the smallest one that meets there, so a
    large group costs rows in proportion to its size, not pairs.
    """
    masked = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(covering_masks(radius))))
    tables = prints.select("fingerprint", F.inline(masked))
    shared = tables.groupBy("mask", "bits").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    near = stored(spark, tables.join(shared.select("mask", "bits"), ["mask", "bits"], "left_semi").select("fingerprint").distinct(), "near-prints")

    half = (radius + 1) // 2
    flips = [0] + [sum(1 << bit for bit in bits) for n in range(1, half + 1) for bits in combinations(range(64), n)]
    flips = [(f - (1 << 64) if f >> 63 else f, f.bit_count()) for f in flips]
    steps = F.array(*(F.struct(F.lit(f).alias("flip"), F.lit(n).alias("flipped")) for f, n in flips))
    halfway = near.select("fingerprint", F.inline(steps)).select("fingerprint", "flipped", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    if radius % 2 == 0:
        # All that meet in a value are within the radius of each other.
        met = halfway.groupBy("middle").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
        pairs = met.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    else:
        # Only one of the two may have come the longer way.
        met = halfway.groupBy("middle").agg(
            F.collect_list(F.when(F.col("flipped") < half, F.col("fingerprint"))).alias("close"), F.collect_list("fingerprint").alias("all")
        ).where("size(close) > 0 and size(all) > 1")
        pairs = met.select(F.array_min("close").alias("a"), F.explode("all").alias("b"))
    return pairs.where("a <> b").distinct()


def components(spark: SparkSession, prints: DataFrame, radius: int) -> DataFrame:
    """The rows of prints, one per distinct fingerprint, with component: a fingerprint that stands for all that are linked, never null."""
    groups = connected_components(spark, near_fingerprints(spark, prints.select("fingerprint"), radius))
    return prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most radius bits.

    Returns one row per row of docs (doc_id, text; other columns are ignored):
    doc_id, fingerprint (long) and component_id, the smallest doc_id of the
    group. A null or wordless text has fingerprint 0 and groups like any other.
    Repeated rows each return a row; a null doc_id returns a row, and its group
    is null only if no member has an id. An empty table gives an empty result.
    """
    marked = stored(spark, docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    # Exact copies meet here: from now on a fingerprint is one row, however many texts have it.
    prints = stored(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    placed = components(spark, prints, radius)
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without all but the first of each near-duplicate group, columns unchanged.

    The first is the one with the smallest doc_id; rows without a doc_id come
    last. Of rows that share this doc_id one stays, and of a group without any
    doc_id one row stays.
    """
    marked = docs.select(F.struct("*").alias("row"), fingerprints(F.col("text"), shingle).alias("fingerprint"), F.monotonically_increasing_id().alias("number"))
    marked = stored(spark, marked, "numbered-texts")  # from here on a row keeps its number
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "fingerprint", "number")
    prints = stored(spark, marked.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-prints")
    firsts = components(spark, prints, radius).groupBy("component").agg(F.min("first").alias("first")).select("first.number")
    return marked.join(firsts.hint("shuffle_hash"), "number", "left_semi").select("row.*")
