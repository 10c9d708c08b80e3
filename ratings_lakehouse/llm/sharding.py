"""Deal documents into shards by extendible hashing.

The directory is indexed by the first bits of a hash of doc_id. A bucket over
the byte limit is split on its next bit, all others stay as they are, so the
depth of a shard follows the documents in it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored

#: Bits by which the buckets that are still too large are looked at more closely.
FINER = 8


def directory(spark: SparkSession, sizes: DataFrame, most_bytes: int) -> list[DataFrame]:
    """The shards of sizes (bits, n_bytes), as tables (at, depth, shard, ...) of ever finer prefixes.

    at is a prefix of `depth` bits, all of whose documents belong to shard. A
    document belongs to the first table that has its prefix. Only buckets
    within the limit, or whose documents all have one hash, become shards.
    """
    whole = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    upper, lower = 0, min(64, max(0, math.ceil(math.log2(max(1, whole / most_bytes)))) + FINER // 2)
    tables, left = [], sizes
    while True:
        leaf = F.expr(f"shiftrightunsigned(bits, {64 - lower})")
        leaves = stored(spark, left.groupBy(leaf.alias("at")).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"), F.min("bits").alias("low"), F.max("bits").alias("high"), F.max("n_bytes").alias("largest")), "leaves")
        each = leaves.withColumn("split", F.explode(F.sequence(F.lit(min(upper, lower)), F.lit(lower)))).withColumn("prefix", F.expr(f"shiftrightunsigned(at, {lower} - split)"))
        buckets = each.groupBy("split", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("shard_docs"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("largest").alias("largest"))
        fitting = buckets.where((F.col("shard_bytes") <= most_bytes) | (F.col("low") == F.col("high")))
        name = F.when(F.col("split") == 0, "").otherwise(F.expr("lpad(bin(prefix), split, '0')"))
        placed = each.select("at", "split", "prefix").join(fitting.select("split", "prefix", name.alias("shard"), "shard_bytes", "shard_docs", "largest"), ["split", "prefix"])
        widest = placed.groupBy("at").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_docs", "largest"), "split").alias("s")).select("at", "s.*")
        widest = stored(spark, widest, "directory")
        tables.append((lower, widest))
        too_large = leaves.join(widest, "at", "left_anti").select("at")
        if lower == 64 or too_large.isEmpty():
            return tables
        left = left.join(too_large, leaf == F.col("at"), "left_semi")
        upper, lower = lower + 1, min(64, lower + FINER)


def sharded(spark: SparkSession, docs: DataFrame, *, most_bytes: int = 64 << 20) -> DataFrame:
    """docs (doc_id, text, ...) with n_bytes, shard, shard_bytes and shard_docs; its own columns of these names give way.

    shard is the hash prefix as text of 0 and 1; the empty prefix holds all.
    n_bytes is the UTF-8 length of the text, 0 for null. Every shard holds at
    most `most_bytes` bytes, except one of a single longer document. Rows that
    share a doc_id, or have none, have one hash; if they alone are over the
    limit, they are dealt in equal numbers to parts named by a suffix.
    """
    added = ["n_bytes", "shard", "shard_bytes", "shard_docs"]
    docs = docs.drop(*added)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id").alias("bits"), F.spark_partition_id().alias("task"), n_bytes.alias("n_bytes"))
    sizes = stored(spark, sized.select("bits", "n_bytes"), "document-sizes")
    found, repeated = None, False
    for depth, table in directory(spark, sizes, most_bytes):
        named = table.select(F.col("at").alias(f"at_{depth}"), F.struct("shard", "shard_bytes", "shard_docs", "largest").alias(f"in_{depth}"))
        at = F.expr(f"shiftrightunsigned(bits, {64 - depth})")
        sized = sized.join(named, at == F.col(f"at_{depth}"), "left").drop(f"at_{depth}")
        found = F.col(f"in_{depth}") if found is None else F.coalesce(found, F.col(f"in_{depth}"))
        repeated = repeated or not table.where(_over(most_bytes)).isEmpty()
    out = ["row.*", *added]
    placed = sized.withColumn("in", found).select("row", "n_bytes", "in.*", "bits", "task")
    if not repeated:
        return placed.select(out)
    # Rows of one hash are numbered within the task that read them, so that they need not meet.
    row = F.row_number().over(Window.partitionBy("bits", "task").orderBy("n_bytes")) - 1
    part = F.floor(row / F.greatest(F.lit(1), F.floor(F.lit(most_bytes) / F.greatest("largest", F.lit(1)))))
    parts = placed.where(_over(most_bytes)).withColumn("shard", F.concat_ws("-", "shard", "task", part))
    each = Window.partitionBy("bits", "shard")
    parts = parts.withColumns({"shard_bytes": F.sum("n_bytes").over(each), "shard_docs": F.count("*").over(each)})
    return placed.where(~_over(most_bytes)).select(out).unionByName(parts.select(out))


def _over(most_bytes: int) -> Column:
    """Shards of several rows with one hash that are over the limit."""
    return (F.col("shard_bytes") > most_bytes) & (F.col("shard_docs") > 1)
