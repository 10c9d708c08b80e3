"""Runs of words that repeat over and over, and the texts without the repeats.

Every completed block of 2^k words of a text is a catcher. Each word that
follows ends a suffix as long as the block; if the two are equal within 2^k
words, a square is caught whose period is their distance. Blocks also catch the
suffixes completed before them. Comparing further words to both sides of a
square gives its run, so squares of one run merge. A period is caught by blocks
of the next power of two alone, which makes one comparison a word and level.

The comparisons of a level don't depend on each other, so they are made for all
words of many texts at once, with hashes from running sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_lakehouse.llm import text as words_of

#: A run has this many words, and repeats its period this many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4

_BYTE_CODES = np.random.default_rng(20_250_613).integers(1, 1 << 63, 256, dtype=np.uint64)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _least(block: int) -> int:
    """Words of the shortest run whose period is caught by blocks of this size."""
    return max(LEAST_WORDS, LEAST_REPEATS * (block // 2 + 1))


def _squares(grams: np.ndarray, low: np.ndarray, high: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where squares start that blocks of this size catch, and their periods.

    grams are the hashes of the `block` words from each word on; low and high
    are the ends of each word's text. Only the nearest suffix that equals a
    block counts, as the others repeat a shorter period.
    """
    at = np.arange(len(grams))
    past = (at - low) & (block - 1)
    # The catcher before each suffix, and the one after it; where there is none, the equal ones are sorted out.
    before = np.maximum(at - past - block * (past == 0), 0)
    late = np.flatnonzero(grams[before] == grams)
    late = late[(late > low[late]) & (late + block <= high[late])]
    after = np.minimum(at - past + block, len(at) - 1)
    early = np.flatnonzero(grams[after] == grams)
    early = early[early - past[early] + 2 * block <= high[early]]
    _, nearest = np.unique(before[late], return_index=True)
    late = late[nearest]
    _, nearest = np.unique(after[early][::-1], return_index=True)
    early = early[::-1][nearest]
    starts = np.concatenate([before[late], early])
    periods = np.concatenate([late - before[late], after[early] - early])
    own = periods > block // 2
    return starts[own], periods[own]


def _agree(runs: words_of.RunSums, one: np.ndarray, other: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words from one and other on are equal, forwards (way 1) or backwards (way -1), at most room."""
    same = np.zeros(len(one), dtype=np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step // 2:
        maybe = np.flatnonzero(same + step <= room)
        a, b = one[maybe] + way * same[maybe], other[maybe] + way * same[maybe]
        if way < 0:
            a, b = a - step, b - step
        same[maybe[runs.of(a, a + step) == runs.of(b, b + step)]] += step
    return same


def runs_of(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts whose words are given as numbers: text, start, length and period, in this order.

    Words first[i] to first[i + 1] are those of text i.
    """
    texts, lengths, found, block = np.arange(len(first) - 1), np.diff(first), [], 1
    while True:
        long = lengths >= _least(block)
        if not long.any():
            break
        if not long.all():
            words, texts, lengths = words[np.repeat(long, lengths)], texts[long], lengths[long]
        ends = np.cumsum(lengths)
        low, high = np.repeat(ends - lengths, lengths), np.repeat(ends, lengths)
        runs, at = words_of.RunSums(words), np.arange(len(words))
        start, period = _squares(runs.of(at, np.minimum(at + block, len(words))), low, high, block)
        back = _agree(runs, start, start + period, start - low[start], -1)
        ahead = _agree(runs, start, start + period, high[start] - start - period, 1)
        length, text = back + period + ahead, np.repeat(texts, lengths)[start]
        whole = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([text, start - back - low[start], length, period])[:, whole])
        block *= 2
    if not found:
        return tuple(np.zeros((4, 0), dtype=np.int64))
    found = np.unique(np.concatenate(found, axis=1), axis=1)
    return tuple(found[:, np.lexsort((found[3], found[1], found[0]))])


def _collapsed(piece: words_of.Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of all texts, joined by one space within a text: all bytes, and how many each text has."""
    starts, ends, rows = piece.starts[kept], piece.ends[kept], piece.rows()[kept]
    joined = np.diff(rows, prepend=-1) == 0
    starts = starts - joined  # white space stands before every word but a text's first
    data, change = piece.data.copy(), np.zeros(len(piece.data) + 1, dtype=np.int8)
    data[starts[joined]] = 32
    change[starts] += 1
    change[ends] -= 1
    return data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)], np.bincount(rows, ends - starts, piece.texts).astype(np.int64)


def periodic_runs(docs: DataFrame, *keep: str) -> DataFrame:
    """Find the periodic runs in each whole text of docs (text); returns the columns `keep`, runs and collapsed.

    A run is a stretch of white-space separated words in which words `period`
    apart are equal, as long as it can be, with its smallest period, at least
    6 words and four periods long. runs lists start (word number from 0),
    length and period in order of start. collapsed is the text with only the
    first period of each run, words joined by one space. Null is an empty text.
    Case counts. A row's result depends on its text alone, so repeated rows and
    any other columns don't matter.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        counts, runs, sizes, collapsed = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)], []
        for piece in words_of.pieces(texts, words_of.SPACED):
            words = words_of.mix(words_of.RunSums(_BYTE_CODES[piece.data]).of(piece.starts, piece.ends))
            text, start, length, period = runs_of(words, piece.first)
            change, at = np.zeros(len(words) + 1, dtype=np.int64), piece.first[text] + start
            np.add.at(change, at + period, 1)
            np.add.at(change, at + length, -1)
            data, size = _collapsed(piece, np.cumsum(change[:-1]) == 0)
            counts.append(np.bincount(text, minlength=piece.texts))
            runs.append(pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(RUN)))
            sizes.append(size)
            collapsed.append(data)
        ends = [np.concatenate([[0], np.cumsum(np.concatenate(c))]) for c in (counts, sizes)]
        lists = pa.ListArray.from_arrays(pa.array(ends[0], pa.int32()), pa.concat_arrays([pa.array([], RUN), *runs]))
        data = np.concatenate([np.zeros(0, np.uint8), *collapsed])
        strings = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends[1].astype(np.int64)), pa.py_buffer(data))
        return pa.StructArray.from_arrays([lists, strings.cast(pa.string())], ["runs", "collapsed"])

    return docs.select(*keep, find("text").alias("found")).select(*keep, "found.*")
