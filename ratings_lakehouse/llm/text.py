"""Words of whole texts as numpy arrays, for jobs that hash or count words inside Spark tasks.

A batch of texts is one byte buffer with row offsets. Words are found by a
table of word bytes, and any run of bytes (a word, a prefix) or of words (a
shingle, a window) is hashed from running sums, so no Python code runs per
word. A-Z count as a-z; all other bytes are taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is one piece of its own.
PIECE_BYTES = 2_000_000

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20_250_101).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[int, np.ndarray] = {}

#: Bytes of words that white space separates: all but space and \x09-\x0D.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of words made of letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(step: int, n: int) -> np.ndarray:
    """step to the powers 0 to n - 1, modulo 2^64."""
    have = _powers.get(step)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), step, dtype=np.uint64)
        have[0] = 1
        if n <= PIECE_BYTES + 1:
            _powers[step] = np.multiply.accumulate(have, out=have)
        else:
            np.multiply.accumulate(have, out=have)
    return have[:n]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run codes[start:end]; equal runs have equal hashes."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_STEP, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_STEP_BACK, len(codes) + 1)[starts])


class RunSums:
    """Running sums of codes, to compare any runs of them at any time: of() gives equal runs equal numbers."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power(_STEP, len(codes)), out=self.sums[1:])
        self.back = _power(_STEP_BACK, len(codes) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.back[starts]


@dataclass
class Words:
    """The words of some consecutive texts: their bytes, and the text each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: for each text the index of its first word, and the number of words at last

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(self.texts), self.counts())

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_CODES[self.data], self.starts, self.ends)

    def prefix_hashes(self, *lengths: int) -> list[np.ndarray]:
        """Hashes of the first bytes of each word; shorter words count whole."""
        codes = _BYTE_CODES[self.data]
        return [run_hashes(codes, self.starts, np.minimum(self.starts + n, self.ends)) for n in lengths]


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each n consecutive words, whatever text they are in."""
    starts = np.arange(max(0, len(words) - n + 1))
    return run_hashes(words, starts, starts + n)


def in_one_text(first: np.ndarray, n: int) -> np.ndarray:
    """Which runs of n consecutive words lie in one text."""
    total = int(first[-1])
    fits = np.ones(max(0, total - n + 1), dtype=bool)
    for back in range(1, n):
        cut = first[1:-1] - back
        fits[cut[(cut >= 0) & (cut < len(fits))]] = False
    return fits


def pieces(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """The words of all texts in order, some texts at a time; null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(at, at[row] + PIECE_BYTES, side="right")) - 1)
        upto = min(upto, len(texts))
        yield _words(data[at[row] : at[upto]], at[row : upto + 1] - at[row], word_bytes)
        row = upto


def _words(data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = at[:-1][at[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    closes = inside[:-1] & ~inside[1:]
    last = at[1:][at[1:] > 0] - 1
    closes[last] = inside[last]
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, at))
