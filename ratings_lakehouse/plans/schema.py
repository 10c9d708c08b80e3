"""Declared schemas of the published layers and the check that tables conform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratings_lakehouse.errors import DataQualityError

# Declared columns of every published layer, in order, with their Spark types.
DECLARED_LAYERS: dict[str, list[tuple[str, str]]] = {
    "bronze_ratings": [
        ("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"),
        ("rating_ts", "bigint"), ("rated_at", "timestamp"), ("ingested_at", "timestamp"),
    ],
    "bronze_movies": [
        ("movie_id", "bigint"), ("title", "string"), ("genres", "string"),
        ("ingested_at", "timestamp"),
    ],
    "silver_ratings_enriched": [
        ("movie_id", "bigint"), ("user_id", "bigint"), ("rating", "double"),
        ("rating_ts", "bigint"), ("rated_at", "timestamp"), ("ingested_at", "timestamp"),
        ("title", "string"), ("genres", "string"), ("rating_date", "date"),
    ],
    "gold_movie_daily_metrics": [
        ("rating_date", "date"), ("movie_id", "bigint"), ("title", "string"),
        ("ratings_count", "bigint"), ("avg_rating", "double"), ("min_rating", "double"),
        ("max_rating", "double"),
    ],
}

SCHEMA_CHECK_DDL = "layer string, position int, column_name string, data_type string, conforms boolean"


def schema_conformance(tables: dict[str, DataFrame]) -> list[tuple]:
    """(layer, position, column_name, data_type, conforms) for every declared column.

    A column conforms when the produced table has that name at that position
    with that type. Only schemas are compared; no data is read.
    """
    rows = []
    for layer, declared in DECLARED_LAYERS.items():
        fields = tables[layer].schema.fields if layer in tables else []
        for pos, (name, dtype) in enumerate(declared, start=1):
            ok = (
                pos <= len(fields)
                and fields[pos - 1].name == name
                and fields[pos - 1].dataType.simpleString() == dtype
            )
            rows.append((layer, pos, name, dtype, ok))
    return rows


def layer_schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame(schema_conformance(tables), SCHEMA_CHECK_DDL)


def require_conformance(tables: dict[str, DataFrame]) -> None:
    """Raise before publishing when a layer lacks a declared column or has another type."""
    bad = [f"{r[0]}.{r[2]}@{r[1]}:{r[3]}" for r in schema_conformance(tables) if not r[4]]
    extra = [
        f"{layer} has {len(tables[layer].columns)} columns, declared {len(cols)}"
        for layer, cols in DECLARED_LAYERS.items()
        if layer in tables and len(tables[layer].columns) != len(cols)
    ]
    if bad or extra:
        raise DataQualityError("layers do not conform: " + "; ".join(bad + extra))
