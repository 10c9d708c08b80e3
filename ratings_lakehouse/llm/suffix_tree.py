"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of one or more words. Contexts of each length
grow from the common ones a word shorter, and one is kept only where the words
that follow it differ enough from those that follow its suffix. The next word
is predicted by the longest kept suffix of what came before, smoothed by the
shorter ones, down to the frequencies of single words.

What a run of words adds to the logarithm of a text's probability does not
depend on the rest of the text. These weights and the counts of words grow with
the corpus and stay in tables that are joined; only the common ones, of which
there is a greatest number, are copied to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_lakehouse.llm import text as words_of
from ratings_lakehouse.llm.store import emptied, shuffles_freed, stored

#: Stands for the end of a text in place of a word's hash.
END = np.uint64(0xE0D)
#: Runs that a task holds before it adds up equal ones and passes them on.
HELD = 1_000_000
#: Tokens of the corpus for each group in which the runs of all tasks are added up.
GROUP_TOKENS = 2_000_000
#: The less common runs of all texts are looked up in so many turns, each of which frees its shuffle files.
TURNS = 2


class Keys:
    """Sorted 64-bit keys with a small table that rules most others out."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.top = np.zeros(1 << 20, dtype=bool)
        self.top[keys >> np.uint64(44)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of wanted are keys, as positions in wanted and in the keys."""
        maybe = np.flatnonzero(self.top[wanted >> np.uint64(44)])
        at = np.searchsorted(self.keys, wanted[maybe])
        at[at == len(self.keys)] = 0
        same = self.keys[at] == wanted[maybe] if len(self.keys) else np.zeros(0, dtype=bool)
        return maybe[same], at[same]


class BitMap:
    """A bit for each value of a hash's first 26 bits: rules out most hashes that a table lacks, and none that it has."""

    def __init__(self, table: DataFrame):
        bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(gram, 38) & 63 as int))")
        rows = table.groupBy(F.shiftrightunsigned("gram", 44).alias("at")).agg(F.bit_or(bit).alias("bits"))
        with shuffles_freed(table.sparkSession):
            rows = rows.toArrow()
        self.bits = np.zeros(1 << 20, dtype=np.uint64)
        self.bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def may_have(self, wanted: np.ndarray) -> np.ndarray:
        return (self.bits[wanted >> np.uint64(44)] >> (wanted >> np.uint64(38) & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class SuffixTree:
    counts: DataFrame  #: (word, n) of every training word
    tokens: int
    distinct: int
    discount: float
    common: Keys
    common_counts: np.ndarray
    weights: DataFrame | None = None  #: (gram, weight) of the less common runs of words that change a probability; weights of one run add up
    weighted: BitMap | None = None
    common_runs: Keys | None = None
    common_weights: np.ndarray | None = None
    depth: int = 0

    def base(self, n):
        """Probability of a word seen n times, by adding a tenth to every count."""
        return (n + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))

    def root(self, n):
        """Probability of a word seen n times without context; what each seen word gives up goes to unseen ones."""
        if not self.tokens:
            return n * 0 + 1.0
        unseen = self.discount * self.distinct / self.tokens
        if isinstance(n, Column):
            return F.when(n > 0, (n - self.discount) / self.tokens).otherwise(unseen)
        return np.where(n > 0, (n - self.discount) / self.tokens, unseen)


def _tokens(piece: words_of.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end after each text, and where each text starts."""
    return np.insert(piece.hashes(), piece.first[1:], END), piece.first + np.arange(piece.texts + 1)


def _pair(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The hash of a run, from those of the run without its last word and of the run without its first."""
    return words_of.mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def _grams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hashes of each `length` consecutive tokens."""
    for _ in range(length - 1):
        tokens = _pair(tokens[:-1], tokens[1:])
    return tokens


def _summed(context: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal runs added up: their hashes in ascending order, and the columns. A single n counts for every run."""
    grams = _pair(context, shorter)
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    if len(n) != len(grams):
        total = np.diff(first, append=len(grams)).astype(n.dtype) * n
    else:
        total = np.add.reduceat(n[order], first) if len(first) else n
    grams, order = grams[first], order[first]
    return grams, context[order], shorter[order], total


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names.split())


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for texts in batches:
            for piece in words_of.pieces(texts["text"], words_of.SPACED):
                more, back = np.unique(np.concatenate([words, _tokens(piece)[0]]), return_inverse=True)
                n = np.bincount(back, np.concatenate([n, np.ones(len(back) - len(words), np.int64)])).astype(np.int64)
                words = more
                if len(words) > HELD:
                    yield _batch("word n", words, n)
                    words, n = words[:0], n[:0]
        yield _batch("word n", words, n)

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _run_counts(docs: DataFrame, length: int, known: BitMap, least: int, groups: int) -> DataFrame:
    """The runs of `length` tokens that occur `least` times: context (without its last token), shorter (without its first), n.

    Only runs whose two shorter ones may be in known count. Most runs of a
    corpus occur once, so they are shuffled as lists sorted by context, which
    take a third of the space of rows. Runs are dealt by hash into `groups`
    even groups, and a task sends a run that it has often only once.
    """

    def lists(held: tuple[list[np.ndarray], list[np.ndarray]]) -> pa.RecordBatch:
        """What was held, which is given up at once: beside these runs there is room for few copies of them."""
        whole = []
        for parts in held:
            whole.append(np.concatenate(parts))
            parts.clear()
        grams, *summed = _summed(whole.pop(0), whole.pop(), np.ones(1, np.int32))
        group = (grams % np.uint64(groups)).astype(np.int32)
        del grams
        order = np.lexsort((summed[0], group))
        sizes = np.bincount(group, minlength=groups)
        del group
        ends = pa.array(np.append(0, np.cumsum(sizes[sizes > 0])), pa.int32())
        columns = []
        while summed:
            column = summed.pop(0)[order]
            columns.append(pa.ListArray.from_arrays(ends, pa.array(column if column.dtype == np.int32 else column.view(np.int64))))
        return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sizes)), *columns], ["part", "context", "shorter", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = [], []
        for texts in batches:
            for piece in words_of.pieces(texts["text"], words_of.SPACED):
                tokens, first = _tokens(piece)
                runs = _grams(tokens, length - 1)
                fits = known.may_have(runs)
                use = np.flatnonzero(words_of.in_one_text(first, length) & fits[:-1] & fits[1:])
                held[0].append(runs[use])
                held[1].append(runs[use + 1])
                if sum(map(len, held[0])) > HELD:
                    yield lists(held)
        if held[0]:
            yield lists(held)

    def add_up(group: pa.Table) -> pa.Table:
        flat = [group[c].combine_chunks().flatten().to_numpy() for c in ("context", "shorter", "n")]
        columns = _summed(flat[0].view(np.uint64), flat[1].view(np.uint64), flat[2].astype(np.int64))
        often = columns[3] >= least
        return pa.Table.from_batches([_batch("context shorter n", *(c[often] for c in columns[1:]))])

    parts = docs.select("text").mapInArrow(count, "part bigint, context array<bigint>, shorter array<bigint>, n array<int>")
    return parts.groupBy("part").applyInArrow(add_up, "context bigint, shorter bigint, n bigint")


def _gram() -> Column:
    """The hash of a counted run."""

    @F.arrow_udf("bigint")
    def of(context: pa.Array, shorter: pa.Array) -> pa.Array:
        return pa.array(_pair(context.to_numpy().view(np.uint64), shorter.to_numpy().view(np.uint64)).view(np.int64))

    return of("context", "shorter")


def _sorted(rows, key: str) -> dict[str, np.ndarray]:
    """Columns of a small result in the order of a column of hashes."""
    columns = {c: rows[c].to_numpy().view(np.uint64) if c != "n" else rows[c].to_numpy() for c in rows.column_names}
    order = np.argsort(columns[key])
    return {c: v[order] for c, v in columns.items()}


def train(
    spark: SparkSession, docs: DataFrame, *, depth: int = 2, least: int = 2, run_share: float = 3e-7, word_share: float = 5e-7, gain: float = 4.0, smoothing: float = 2.0
) -> SuffixTree:
    """Learn from the whole texts of docs (text); A-Z count as a-z, null is an empty text.

    depth is the greatest number of words in a context. Runs of words seen
    `least` times take part in contexts, however large the corpus is. A context
    is kept if its next words are better predicted with it by `gain` units of
    log-likelihood for each of them. Runs from `run_share` and words from
    `word_share` of all tokens on are copied to the tasks.
    """
    counts = stored(spark, _word_counts(docs), "word-counts")
    tokens, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    words = _sorted(counts.where(F.col("n") >= max(2, word_share * tokens)).toArrow(), "word")
    discount = once / (once + 2 * twice) if once and twice else 0.5
    tree = SuffixTree(counts, tokens, distinct, discount, Keys(words["word"]), words["n"], depth=depth)

    # chance is that of the last word of a run, given the others.
    runs = counts.where(F.col("n") >= least).select(F.col("word").alias("gram"), "n", tree.root(F.col("n")).cast("float").alias("chance"))
    weights, made = [], []
    followers = Window.partitionBy("context")
    for length in range(2, depth + 2):
        grams = stored(spark, _run_counts(docs, length, BitMap(runs), least, 1 + tokens // GROUP_TOKENS), "word-runs")
        found = grams.join(runs.select(F.col("gram").alias("shorter"), F.col("chance").alias("before")), "shorter").select("context", _gram().alias("gram"), "n", "before")
        found = found.join(runs.select(F.col("gram").alias("context"), F.col("n").alias("total")), "context")
        found = found.withColumn("rest", F.col("total") - F.sum("n").over(followers) + smoothing)
        found = found.withColumn("after", (F.col("n") + F.col("rest") * F.col("before")) / (F.col("total") + smoothing))
        gained = F.sum(F.col("n") * F.log(F.col("after") / F.col("before")) - gain).over(followers)
        found = found.withColumn("unmet", F.when(gained > 0, F.log10(F.col("rest") / (F.col("total") + smoothing))))
        # Every word behind a context is first taken as unmet there; a known next word makes up for it.
        chance = F.when(F.col("unmet").isNull(), F.col("before")).otherwise(F.col("after")).cast("float").alias("chance")
        found = found.select("gram", "n", chance, (F.log10(F.col("after") / F.col("before")) - F.col("unmet")).cast("float").alias("weight"), "context", "total", F.col("unmet").cast("float").alias("unmet"))
        found = stored(spark, found if length <= depth else found.where("unmet is not null").drop("chance"), "next-words")
        emptied(spark, grams)
        kept = found.where("unmet is not null").groupBy(F.col("context").alias("gram")).agg(F.first("total").alias("n"), F.first("unmet").alias("weight"))
        kept = stored(spark, kept, "contexts")
        weights += [found.where("weight is not null").select("gram", "n", "weight"), kept]
        made += [found, kept]
        runs = found
    weights = reduce(DataFrame.union, weights)
    tree.weighted = BitMap(weights)
    often = F.col("n") >= run_share * tokens
    common = weights.where(often).toArrow()
    keys, back = np.unique(common["gram"].to_numpy().view(np.uint64), return_inverse=True)
    tree.common_runs, tree.common_weights = Keys(keys), np.bincount(back, common["weight"].to_numpy(), len(keys))
    tree.weights = stored(spark, weights.where(~often).select("gram", "weight"), "run-weights")
    emptied(spark, *made)
    return tree


def _common_weights(tree: SuffixTree, tokens: np.ndarray, first: np.ndarray, row: np.ndarray) -> np.ndarray:
    """What the common runs add to each text."""
    added = np.zeros(len(first) - 1)
    for length in range(1, tree.depth + 2):
        at, key = tree.common_runs.find(_grams(tokens, length))
        fits = words_of.in_one_text(first, length)[at]
        added += np.bincount(row[at[fits]], tree.common_weights[key[fits]], len(added))
    return added


def _other_weights(spark: SparkSession, docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """What the less common runs add to all copies of each text: text_id, weight."""
    local = replace(tree, counts=None, weights=None)

    def runs(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for texts in batches:
            ids, done = texts["text_id"].to_numpy(), 0
            for piece in words_of.pieces(texts["text"], words_of.SPACED):
                tokens, first = _tokens(piece)
                row = np.repeat(ids[done : done + piece.texts], np.diff(first))
                done += piece.texts
                for length in range(1, local.depth + 2):
                    grams = _grams(tokens, length)
                    other = words_of.in_one_text(first, length) & local.weighted.may_have(grams)
                    other &= grams % np.uint64(TURNS) == turn
                    other[local.common_runs.find(grams)[0]] = False
                    yield _batch("text_id gram", row[: len(grams)][other], grams[other])

    summed, turns = F.sum("weight").alias("weight"), []
    for turn in range(TURNS):
        found = docs.select(_text_id(), "text").mapInArrow(partial(runs, turn=turn), "text_id bigint, gram bigint").join(tree.weights, "gram")
        turns.append(stored(spark, found.groupBy("text_id").agg(summed), "text-weights"))
    return reduce(DataFrame.union, turns).groupBy("text_id").agg(summed)


def _text_id() -> Column:
    return F.xxhash64("text").alias("text_id")


def scores(spark: SparkSession, docs: DataFrame, tree: SuffixTree, *keep: str) -> DataFrame:
    """Score the whole text of each row of docs; returns the columns `keep` and

    n_tokens (words and one end), n_known (tokens seen in training), base_score
    (log10 probability by word frequency alone) and score (by the tree). All
    unseen words count as one word. Null and empty texts are one end.
    """
    item = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double,rare:array<bigint>>"
    names = ["n_tokens", "n_known", "base_score", "score", "rare"]
    local = replace(tree, counts=None, weights=None, weighted=None)
    others = _other_weights(spark, docs, tree)

    def lists(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.view(np.int64)))

    @F.arrow_udf(item)
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in words_of.pieces(texts, words_of.SPACED):
            tokens, first = _tokens(piece)
            row = np.repeat(np.arange(piece.texts), np.diff(first))
            count = np.zeros(len(tokens), dtype=np.int64)
            at, key = local.common.find(tokens)
            count[at] = local.common_counts[key]
            known = count > 0
            total = lambda values: np.bincount(row, np.log10(values) * known, piece.texts)
            added = _common_weights(local, tokens, first, row)
            n_known = np.bincount(row, known, piece.texts).astype(np.int64)
            parts.append((np.diff(first), n_known, total(local.base(count)), total(local.root(np.maximum(count, 1))) + added, np.diff(first) - n_known, tokens[~known]))
        if not parts:
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            return pa.array([], pa.struct(list(zip(names, kinds))))
        *columns, n_rare, rare = (np.concatenate(c) for c in zip(*parts))
        return pa.StructArray.from_arrays([*map(pa.array, columns), lists(n_rare, rare)], names)

    # The given columns stay together in one, so that their names can't clash.
    marked = docs.select(F.struct(*keep).alias("kept"), _text_id(), F.monotonically_increasing_id().alias("row"), of("text").alias("s")).select("kept", "text_id", "row", "s.*")
    marked = stored(spark, marked, "scored-texts")  # from here on a row keeps its number
    rare = marked.select("row", F.explode("rare").alias("word"))
    n = F.coalesce("n", F.lit(0))
    found = rare.join(tree.counts, "word", "left").groupBy("row").agg(
        F.count_if(n > 0).alias("known"), F.sum(F.log10(tree.base(n))).alias("base"), F.sum(F.log10(tree.root(n))).alias("root"),
    )
    # Equal texts share an id, so what was added up for all of them is dealt out evenly.
    added = marked.groupBy("text_id").count().join(others, "text_id").select("text_id", (F.col("weight") / F.col("count")).alias("weight"))
    add = lambda column, *more: sum((F.coalesce(m, F.lit(0)) for m in more), F.col(column)).alias(column)
    return marked.join(found, "row", "left").join(added, "text_id", "left").select(
        "kept.*", "n_tokens", add("n_known", "known"), add("base_score", "base"), add("score", "root", "weight")
    )
