"""ZIP drops: listing their members and extracting CSV members as rows.

Archives arrive as rows of (path, modificationTime, length, content), the
shape of Spark's ``binaryFile`` source, so a folder of drops is read with
``spark.read.format("binaryFile").load(folder)``. Spark cannot open a ZIP, so
a small Python step inside ``mapInArrow`` decompresses one archive at a time
on the executors and tokenises its CSV member with the standard RFC 4180
reader; binding columns by header name, typing and everything after is Spark.
Archives are spread over tasks by path; one archive is never split, and the
``binaryFile`` source holds an archive whole in memory (at most 2 GB), so very
large drops are better unpacked to storage and read with the CSV source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = "path string, member string, header array<string>, fields array<string>"
MEMBERS_SCHEMA = "path string, members array<string>"
_BATCH_ROWS = 8192


def _member_matches(name: str, wanted: str) -> bool:
    return name == wanted or name.endswith("/" + wanted)


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import io
    import zipfile

    for batch in batches:
        paths, members = [], []
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                names = [i.filename for i in zf.infolist() if not i.is_dir()]
            paths.append(path)
            members.append(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(members, pa.list_(pa.string()))],
            names=["path", "members"],
        )


def _csv_records(wanted: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import csv
        import io
        import zipfile

        csv.field_size_limit(2**31 - 1)  # a field may be as long as its archive
        buf: dict[str, list] = {"path": [], "member": [], "header": [], "fields": []}

        def flush():
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(buf["path"], pa.string()),
                    pa.array(buf["member"], pa.string()),
                    pa.array(buf["header"], pa.list_(pa.string())),
                    pa.array(buf["fields"], pa.list_(pa.string())),
                ],
                names=["path", "member", "header", "fields"],
            )
            for v in buf.values():
                v.clear()
            return out

        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                    for info in zf.infolist():
                        if info.is_dir() or not _member_matches(info.filename, wanted):
                            continue
                        with zf.open(info) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")
                            header = None
                            for record in csv.reader(text):
                                if not record:
                                    continue
                                if header is None:
                                    header = [h.strip() for h in record]
                                    continue
                                buf["path"].append(path)
                                buf["member"].append(info.filename)
                                buf["header"].append(header)
                                buf["fields"].append([f if f != "" else None for f in record])
                                if len(buf["path"]) >= _BATCH_ROWS:
                                    yield flush()
        if buf["path"]:
            yield flush()

    return run


def _spread(archives: DataFrame) -> DataFrame:
    return archives.select("path", "content").repartition("path")


def archive_members(archives: DataFrame) -> DataFrame:
    """(path, members): the file members of every archive, folders left out."""
    return _spread(archives).mapInArrow(_list_members, MEMBERS_SCHEMA)


def extract_csv_member(archives: DataFrame, member: str, columns: Sequence[str]) -> DataFrame:
    """Data records of the ``member`` CSV of every archive, ``columns`` bound by header name.

    Rows are (path, *columns) as text; empty fields are NULL; line ends (LF or
    CRLF) are not part of values. Archives without the member give no rows.
    """
    records = _spread(archives).mapInArrow(_csv_records(member), RECORD_SCHEMA)
    picked = []
    for name in columns:
        pos = F.array_position("header", F.lit(name)).cast("int")
        missing = F.raise_error(
            F.concat(F.lit(f"CSV column {name} is missing in "), F.col("path"), F.lit("!"), F.col("member"))
        )
        picked.append(
            F.when(pos > 0, F.try_element_at("fields", pos)).otherwise(missing).alias(name)
        )
    return records.select("path", *picked)


def member_check(archives: DataFrame, required: Sequence[str] = ("ratings.csv", "movies.csv")) -> DataFrame:
    """Per archive: which required members it holds and the first one missing."""
    members = archive_members(archives)
    def holds(name: str):
        return F.exists("members", lambda m: (m == name) | m.endswith("/" + name))

    flags = {name: holds(name) for name in required}
    missing = F.lit(None).cast("string")
    for name in reversed(list(required)):
        missing = F.when(~flags[name], F.lit(name)).otherwise(missing)
    return members.select(
        "path",
        flags[required[0]].alias("has_ratings"),
        flags[required[1]].alias("has_movies"),
        missing.alias("missing_member"),
        F.size("members").cast("long").alias("member_count"),
    )
