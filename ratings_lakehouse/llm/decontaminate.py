"""Find benchmark passages in documents by winnowed fingerprints.

Of all hashes of `gram` consecutive words inside a window, winnowing keeps the
smallest. A window that occurs in two texts has the same smallest hash in both,
so a shared window is never missed, and few hashes stand for a text. The
benchmark's fingerprints go to the tasks as a bit map of fixed size. Document
windows whose fingerprint it holds are joined with the benchmark's windows by
the hash of all their words, which decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm import text as words_of
from ratings_lakehouse.llm.store import stored

WINDOWS = "struct<n_words:bigint,windows:array<struct<start:int,length:int,fingerprint:bigint,words_hash:bigint>>>"


def winnowed(words: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each `length` consecutive words the smallest hash of `gram` words in them."""
    grams = words_of.gram_hashes(words, gram)
    left, done = length - gram + 1, 1
    while done < left:
        step = min(done, left - done)
        grams = np.minimum(grams[:-step], grams[step:])
        done += step
    return grams


def _windows(lengths: list[int], gram: int, bits: np.ndarray | None, whole_if_short: bool):
    """An Arrow function: texts to their word counts and windows.

    lengths are the window lengths looked for. bits, if given, is the bit map
    that a window's fingerprint must be in. whole_if_short: a text with fewer
    words than the window is one window of its own length.
    """

    def of(texts: pa.Array) -> pa.Array:
        counts, per_text, parts = [], [], []
        for piece in words_of.pieces(texts, words_of.ALPHANUMERIC):
            hashes, first, n = piece.hashes(), piece.first, piece.counts()
            counts.append(n)
            found = []
            for length in sorted({*lengths, *(np.unique(n[(n > 0) & (n < max(lengths))]).tolist() if whole_if_short else ())}):
                if len(hashes) < length:
                    continue
                prints = winnowed(hashes, length, min(gram, length))
                use = words_of.in_one_text(first, length)
                if bits is not None:
                    at = prints >> np.uint64(65 - (64 * len(bits)).bit_length())
                    use &= (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
                start = np.flatnonzero(use)
                row = np.searchsorted(first, start, side="right") - 1
                if whole_if_short and length not in lengths:
                    start, row = start[n[row] == length], row[n[row] == length]
                whole = words_of.run_hashes(hashes, start, start + length)
                found.append((row, start - first[row], np.full(len(start), length), prints[start].view(np.int64), whole.view(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5
            order = np.argsort(columns[0], kind="stable")
            parts.append([c[order] for c in columns[1:]])
            per_text.append(np.bincount(columns[0], minlength=piece.texts))
        if not counts:
            return pa.array([], out)
        fields = [np.concatenate(c) for c in zip(*parts)]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(per_text))])
        items = pa.StructArray.from_arrays([pa.array(c, t.type) for c, t in zip(fields, item)], fields=list(item))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)], fields=list(out))

    item = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("words_hash", pa.int64())])
    out = pa.struct([("n_words", pa.int64()), ("windows", pa.list_(item))])
    return F.arrow_udf(of, WINDOWS)


def bit_map(prints: DataFrame, size_log2: int) -> np.ndarray:
    """A bit map of 2^size_log2 bits with the top bits of each fingerprint set.

    Its words are made by aggregation, so at most 2^(size_log2 - 6) small rows
    reach the driver, whatever the number of fingerprints.
    """
    top = F.shiftrightunsigned("fingerprint", 64 - size_log2)
    words = prints.select(top.alias("at")).select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bit"))
    bits = np.zeros(2 ** (size_log2 - 6), dtype=np.uint64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[row.word] = row.bits & 0xFFFF_FFFF_FFFF_FFFF
    return bits


def _covered() -> Column:
    """Words inside any of the spans (start, length) of an array."""
    return F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(done["reach"], span["start"]))).alias("words"),
            F.greatest(done["reach"], span["start"] + span["length"]).alias("reach"),
        ),
        lambda done: done["words"].cast("long"),
    )


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, window: int = 13, gram: int = 5, share: float = 0.05, map_bits: int = 24) -> DataFrame:
    """How much of each document occurs in benchmark items.

    docs has doc_id and text, benchmark has item_id and text; other columns are
    ignored. Words are runs of letters, digits and characters beyond ASCII, in
    lower case. `window` consecutive words of an item, or a whole item of
    fewer, count as found wherever they occur in a document.

    Returns one row per row of docs: doc_id, n_words, n_hit (words inside any
    occurrence), n_items and item_ids (the items found, sorted as text), and
    contaminated (n_hit > 0 and n_hit is at least `share` of the words). A null
    or wordless text has no words and no hits; a wordless item is never found;
    an item without an id counts for n_hit only. Repeated rows return equal rows.
    """
    items = stored(spark, benchmark.select(F.col("item_id").cast("string").alias("item_id"), _windows([window], gram, None, True)("text").alias("w")).select("item_id", F.inline("w.windows")), "benchmark-windows")
    lengths = [r.length for r in items.select("length").distinct().collect()] or [window]  # at most `window` of them
    marks = bit_map(items, map_bits)
    # Rows with equal id and text share a key, and so their hits.
    marked = stored(spark, docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), _windows(lengths, gram, marks, False)("text").alias("w")).select("doc_id", "key", "w.*"), "document-windows")
    spans = marked.where("size(windows) > 0").select("key", F.inline("windows"))
    found = (
        spans.join(items.select("item_id", "length", "words_hash").distinct(), ["length", "words_hash"])
        .groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .select("key", _covered().alias("n_hit"), "item_ids")
    )
    hit = F.coalesce("n_hit", F.lit(0))
    return marked.drop("windows").join(found, "key", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((hit > 0) & (hit >= F.lit(share).cast("decimal(9,6)") * F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that benchmark_hits does not call contaminated, columns unchanged.

    Each row is judged by its own text, also if others share its doc_id.
    """
    hits = benchmark_hits(spark, docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), benchmark, **options)
    bad = stored(spark, hits.where("contaminated").select(F.col("doc_id").alias("key")).distinct(), "contaminated")
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(bad, "key", "left_anti").select("row.*")
