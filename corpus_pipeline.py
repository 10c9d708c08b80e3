"""Turn a folder's documents into shards of a training corpus.

Toxic documents go, one document of each near-duplicate group stays,
documents that quote benchmark items go, the sources are mixed to their
target weights, and what the mix takes is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm import decontaminate, mixing, sharding, simhash, toxicity
from ratings_lakehouse.llm.jobs import TOXIC_FROM
from ratings_lakehouse.llm.store import stored
from ratings_lakehouse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model trained on the folder's labels does not call toxic.

    Labels that teach nothing, as there are none or all are alike, reject nothing.
    """
    model = toxicity.train(spark, docs, read_table(spark, sf_dir, "labels"))
    if not len(model.terms):
        return docs
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return simhash.one_of_each_group(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of which less than a twentieth occurs in the folder's benchmark."""
    return decontaminate.without_contaminated(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, so a document may occur twice."""
    return mixing.take_mix(spark, docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard each belongs to."""
    return sharding.sharded(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
