"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of links (a, b), which may run either way.

    component is the smallest node reachable. Every pass gives each node the
    smallest label around it and then that label's own label, so the number of
    passes grows with the logarithm of the longest path. Labels are written to
    shared storage after each pass. Links with a null end are ignored; a node
    linked only to itself is its own component.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    both = stored(spark, links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        around = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        nearer = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("near"))
        jumped = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = stored(spark, nearer.join(jumped, "near").select("node", F.col("far").alias("label"), (F.col("far") < F.col("label")).alias("moved")), "labels")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
