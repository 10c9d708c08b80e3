"""Score texts for toxicity with a factorization machine over hashed terms.

A term is a word or the beginning of a word, so inflected insults share terms.
Beside a weight, every term has a short vector; the products of the vectors of
two terms in one text give weight to pairs, such as an insult with a group's
name, that a sum of single weights misses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm import text as words_of
from ratings_lakehouse.llm.store import stored

#: Bytes of the word beginnings that are terms beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Strength of the pull of weights towards zero, in rows.
DECAY = 0.5


@dataclass
class FactorizationMachine:
    """terms are sorted term hashes; weights and vectors belong to them by position."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """The probability of each of n texts, given their distinct (text, term position) pairs."""
        total = self.bias + np.bincount(rows, self.weights[terms], n)
        for v in self.vectors.T:
            total += 0.5 * (np.bincount(rows, v[terms], n) ** 2 - np.bincount(rows, v[terms] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _terms_in(piece: words_of.Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, term hash) of every word and word beginning."""
    terms = [piece.hashes(), *piece.prefix_hashes(*BEGINNINGS)]
    return np.tile(piece.rows(), len(terms)), np.concatenate(terms)


def _known_terms(piece: words_of.Words, terms: np.ndarray, coarse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, position in terms) pairs of a piece. coarse marks the top 16 bits of terms."""
    rows, hashes = _terms_in(piece)
    maybe = coarse[hashes >> np.uint64(48)]
    rows, hashes = rows[maybe], hashes[maybe]
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    same = terms[at] == hashes if len(terms) else np.zeros(0, bool)
    pairs = np.unique(rows[same] * len(terms) + at[same])
    return pairs // max(1, len(terms)), pairs % max(1, len(terms))


def _coarse(terms: np.ndarray) -> np.ndarray:
    marks = np.zeros(1 << 16, dtype=bool)
    marks[terms >> np.uint64(48)] = True
    return marks


def _all_terms(text: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def of(texts: pa.Array) -> pa.Array:
        lists = []
        for piece in words_of.pieces(texts, words_of.ALPHANUMERIC):
            rows, hashes = _terms_in(piece)
            order = np.lexsort((hashes, rows))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            lists += np.split(hashes[new].view(np.int64), np.searchsorted(rows[new], np.arange(1, piece.texts)))
        return pa.array(lists, pa.list_(pa.int64()))

    return of(text)


def _terms_of(text: Column, terms: np.ndarray) -> Column:
    """The positions in terms of the terms each text has."""
    coarse = _coarse(terms)

    @F.arrow_udf("array<int>")
    def of(texts: pa.Array) -> pa.Array:
        lists = []
        for piece in words_of.pieces(texts, words_of.ALPHANUMERIC):
            rows, at = _known_terms(piece, terms, coarse)
            lists += np.split(at.astype(np.int32), np.searchsorted(rows, np.arange(1, piece.texts)))
        return pa.array(lists, pa.list_(pa.int32()))

    return of(text)


def _fit(present: np.ndarray, toxic: np.ndarray, factors: int, steps: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and vectors by stochastic gradient steps (Adam) on the logistic loss."""
    random = np.random.default_rng(1)
    n, terms = present.shape
    decay = DECAY / n  # a fixed prior, which weighs less the more rows there are
    rate = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    values = np.zeros((terms + 1, 1 + factors), dtype=np.float32)  # the last row holds the bias
    values[:-1, 1:] = random.normal(0, 0.01, (terms, factors))
    values[-1, 0] = np.log(rate / (1 - rate))
    mean, square, step = np.zeros_like(values), np.zeros_like(values), 0
    passes = -(-steps * 1024 // n)
    for done in range(passes):
        order = random.permutation(n)
        for at in range(0, n, 1024):
            rows = order[at : at + 1024]
            x = present[rows].astype(np.float32)
            w, v = values[:-1, 0], values[:-1, 1:]
            sums = x @ v
            total = values[-1, 0] + x @ w + 0.5 * ((sums**2).sum(1) - x @ (v**2).sum(1))
            wrong = (1 / (1 + np.exp(-np.clip(total, -40, 40))) - toxic[rows]) / len(rows)
            slope = np.zeros_like(values)
            slope[:-1, 0] = wrong @ x + decay * w
            slope[:-1, 1:] = x.T @ (wrong[:, None] * sums) - (wrong @ x)[:, None] * v + 10 * decay * v
            slope[-1, 0] = wrong.sum()
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            values -= 0.02 * (1 - done / passes) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(values[-1, 0]), values[:-1, 0].astype(float), values[:-1, 1:].astype(float)


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, *, most_rows: int = 40_000, most_terms: int = 1_024, factors: int = 6, steps: int = 500) -> FactorizationMachine:
    """Fit the machine on docs (doc_id, text) that labels (doc_id, toxic 0 or 1) covers.

    At most about `most_rows` labelled rows are used, chosen by a hash of
    doc_id; more would not change the model much. Of the terms of toxic texts
    it keeps the `most_terms` whose presence tells most about the label.
    Labels that are null are left out. Without labels of both kinds there is
    nothing to learn: the model has no terms, and every score is one half.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    part = min(1.0, most_rows / max(1, labels.count()))
    chosen = labels.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53)) < part).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # `most_rows` pairs of numbers at most, so it is safe to copy to every task.
    sample = stored(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled-sample")
    none = FactorizationMachine(np.zeros(0, np.uint64), 0.0, np.zeros(0), np.zeros((0, factors)))

    common = sample.where("toxic = 1").select(F.explode(_all_terms(F.col("text"))).alias("term")).groupBy("term").count()
    rows = common.where("count >= 4").orderBy(F.desc("count"), "term").limit(64 * most_terms).toPandas()
    terms = np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))
    found = stored(spark, sample.select("toxic", _terms_of(F.col("text"), terms).alias("terms")), "labelled-terms")
    n, toxic = found.agg(F.count("*"), F.sum("toxic")).first()
    if not n or toxic in (0, n):
        return none
    seen = found.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    # The squared gap to the count expected of an unrelated term, in units of its variance.
    gap = F.col("toxic") - F.col("n") * toxic / n
    told = seen.select("term", (gap * gap / (F.col("n") * (1 - F.col("n") / (n + 1)))).alias("told")).orderBy(F.desc("told"), "term").limit(most_terms).toPandas()
    terms = terms[np.sort(told["term"].to_numpy(np.int64))] if len(told) else terms[:0]

    fitted = sample.select("toxic", _terms_of(F.col("text"), terms).alias("terms")).toArrow()
    lists = fitted["terms"].combine_chunks()
    present = np.zeros((len(lists), len(terms)), dtype=np.uint8)
    present[np.repeat(np.arange(len(lists)), np.diff(lists.offsets)), lists.flatten()] = 1
    return FactorizationMachine(terms, *_fit(present, fitted["toxic"].to_numpy().astype(np.float32), factors, steps))


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """The probability that each text is toxic, from its whole length.

    Null and empty texts get the score of a text without known terms.
    """
    coarse = _coarse(model.terms)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        scores = [model.scores(*_known_terms(p, model.terms, coarse), p.texts) for p in words_of.pieces(texts, words_of.ALPHANUMERIC)]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return of(text)
