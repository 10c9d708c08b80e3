"""Token ids of a corpus as flat binary files that readers can map into memory.

The documents are dealt out by ranges of doc_id. For each range a task writes

* ``N.ids``: the token ids of its documents, one after the other, as unsigned
  little-endian integers of the smallest of 16 or 32 bits that holds every id,
* ``N.offsets``: where each document starts in ``N.ids``, and the end, as
  unsigned 64-bit numbers of ids,
* ``N.docs``: the doc_id of each document as signed 64-bit integers, the
  smallest of which stands for null.

The table ``parts`` lists the files; its column start is the number of ids in
all files before, a prefix sum, so it turns offsets into corpus positions.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NO_ID = -(1 << 63)
#: Words whose ids a task process remembers.
MOST_WORDS = 1_000_000
#: Bytes of text encoded at once; a longer text is encoded alone.
SLICE_BYTES = 8_000_000
PARTS = "part int, n_docs bigint, n_ids bigint"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins across white space, each distinct word once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._forget()

    def _forget(self) -> None:
        self.place, self.ids, self.starts = {}, array("I"), array("Q", [0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.place) + len(distinct) > MOST_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self.place]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.place[word] = len(self.starts) - 1
            self.ids.extend(found.ids)
            self.starts.append(len(self.ids))
        known, starts = np.array(self.ids, dtype=np.uint32), np.array(self.starts, dtype=np.int64)
        at = np.fromiter((self.place[w] for w in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths = starts[at + 1] - starts[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[np.repeat(starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.offsets.to_numpy() - words.offsets[0].as_py()])


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str, *, tokenizer: str, end_id: int) -> DataFrame:
    """Encode docs (doc_id, text) into a new folder on storage that all executors share; returns ``parts``.

    tokenizer is the path of a tokenizers file that splits at white space.
    end_id is written after every document. Documents come in ascending order
    of doc_id, null first, and those with equal ids in the order of their
    texts. Null and empty texts consist of the end id alone.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, attempt = _encoder(tokenizer), TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        store, root = _folder(folder)
        names = {kind: f"{root}/{part:06d}.{kind}" for kind in ("ids", "offsets", "docs")}
        lengths, keys, out = [np.zeros(1, np.uint64)], [], None
        for batch in batches:
            keys.append(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8"))
            for texts in _slices(batch["text"]):
                ids, n = encoder.encode(texts)
                out = out or store.open_output_stream(f"{names['ids']}.{attempt}")
                out.write(np.insert(ids, np.cumsum(n), end_id).astype(encoder.width).tobytes())
                lengths.append((n + 1).astype(np.uint64))
        if out is None:
            return
        out.close()
        offsets = np.cumsum(np.concatenate(lengths), dtype="<u8")
        for kind, data in (("offsets", offsets), ("docs", np.concatenate(keys))):
            with store.open_output_stream(f"{names[kind]}.{attempt}") as other:
                other.write(data.tobytes())
        for name in names.values():  # a task that runs again writes the same and takes the place
            store.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_docs": [len(offsets) - 1], "n_ids": [int(offsets[-1])]})

    store, root = _folder(folder)
    store.create_dir(root)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, PARTS).write.parquet(f"{folder}/counts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = spark.read.schema(PARTS).parquet(f"{folder}/counts")
    counts.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_documents(spark: SparkSession, folder: str, *, tokenizer: str) -> DataFrame:
    """Each document of a folder of token files: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it. ids_crc32 is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _folder(folder)
        width = _encoder(tokenizer).width
        for part, base in ((p, b) for batch in batches for p, b in zip(batch["part"].to_pylist(), batch["start"].to_pylist())):
            ids, offsets, keys = (_mapped(store, f"{root}/{part:06d}.{kind}", dtype) for kind, dtype in (("ids", width), ("offsets", "<u8"), ("docs", "<i8")))
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(keys, mask=keys == NO_ID), "start": offsets[:-1].astype(np.int64) + base, "n_tokens": np.diff(offsets).astype(np.int64), "ids_crc32": pa.array(sums, pa.int64()),
            })

    parts = spark.read.parquet(f"{folder}/parts").select("part", "start")
    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's numbers; a file on a mounted disk is mapped into memory, not read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)
