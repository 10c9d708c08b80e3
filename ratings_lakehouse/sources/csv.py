"""CSV exports read with every column as text, bound by each file's own header.

Spark's CSV reader binds columns by position and takes the header of only one
file. Exports whose files order their columns differently would then be read
into the wrong columns. Here the first line of every file is looked up first,
files with the same header are scanned together, and each scan names its
columns by that header. So data lines are neither joined nor shuffled, and only
the wanted columns are parsed.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratings_lakehouse.errors import DataQualityError

RATINGS_CSV_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
MOVIES_CSV_COLUMNS = ["movieId", "title", "genres"]


@contextmanager
def _one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Plan scans so that each task gets one whole file, and hands over few lines at a time."""
    wanted = {"spark.sql.files.maxPartitionBytes": str(1 << 50), "spark.sql.files.openCostInBytes": str(1 << 50), "spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _first_line(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first line that isn't blank; the rest of the file is not asked for."""
    for batch in batches:
        for at, line in enumerate(batch["value"].to_pylist()):
            if line.strip(" "):
                yield batch.slice(at, 1)
                return


def files_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under ``paths``, grouped by the column names in their first line; files without lines are left out.

    A task stops reading its file at that line.
    """
    lines = spark.read.text(list(paths)).select(F.col("_metadata.file_path").alias("file"), "value")
    firsts = lines.mapInArrow(_first_line, "file string, value string").groupBy(F.col("value").alias("header")).agg(F.sort_array(F.collect_list("file")).alias("files"))
    found = defaultdict(list)
    with _one_file_per_task(spark):
        rows = firsts.collect()
    for row in sorted(rows, key=lambda r: r.files):
        names = next(csv.reader([row.header.lstrip("\ufeff")]))
        found[tuple(name.strip() for name in names)] += map(unquote, row.files)
    return found


def read_csv_by_header(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Rows of CSV files with a header, ``columns`` as text picked by header name.

    Quoting follows RFC 4180 (a doubled quote inside a quoted field is one
    quote). An empty unquoted field is NULL; other text, surrounding spaces
    included, is kept. Extra columns are ignored. A file whose header lacks a
    wanted column, or a missing path, raises DataQualityError naming it.
    ``multi_line`` allows quoted line breaks, at the cost of reading each file
    in one task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    try:
        groups = files_by_header(spark, paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise DataQualityError(f"missing source: {exc}") from exc
        raise
    scans = []
    for header, files in groups.items():
        for name in columns:
            if name not in header:
                raise DataQualityError(f"CSV column {name} is missing in {files[0]}")
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        reader = spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"').option("multiLine", multi_line)
        # Listed names are literal: characters that would match other names are escaped.
        scan = reader.csv(paths if len(groups) == 1 else [re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files])
        scans.append(scan.select(*(F.col(f"_c{header.index(name)}").alias(name) for name in columns)))
    if not scans:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.StringType()) for name in columns]))
    return reduce(DataFrame.unionByName, scans)


def read_ratings_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """userId, movieId, rating, timestamp as text from ratings exports."""
    return read_csv_by_header(spark, paths, RATINGS_CSV_COLUMNS)


def read_movies_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """movieId, title, genres as text from catalogue exports, titles kept intact, line breaks included."""
    return read_csv_by_header(spark, paths, MOVIES_CSV_COLUMNS, multi_line=True)


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as RFC 4180 CSV with a header; NULL as an empty field.

    Fields holding commas, quotes or surrounding spaces are quoted, with inner
    quotes doubled, so a reader gets every value back unchanged.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("escapeQuotes", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
