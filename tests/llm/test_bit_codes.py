"""Vector search against a comparison with all vectors, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratings_lakehouse.llm import bit_codes

VECTORS = "vec_id bigint, embedding array<double>, score string, rank string"


def nearest(rows, k, asks):
    """All comparisons in plain Python order: {row number of a query: [(vec_id, score)]}."""
    fits = [(n, i, np.array(v, dtype=float)) for n, (i, v) in enumerate(rows) if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    size = max(len(v) for _, _, v in fits)
    full = {n: np.pad(v, (0, size - len(v))) for n, _, v in fits}
    out = {}
    for n, i, _ in fits:
        if asks(i):
            scored = [(j, float(full[n] @ full[m])) for m, j, _ in fits if m != n]
            out[n] = (i, sorted(scored, key=lambda s: (-round(s[1], 9), s[0]))[:k])
    return out


@pytest.mark.parametrize("size", [7, 100])
def test_search_finds_the_nearest(spark, size):
    rng = np.random.default_rng(size)
    middle = rng.standard_normal((20, size)) * 3
    vectors = [list(map(float, middle[rng.integers(20)] + rng.standard_normal(size) * rng.choice([0.01, 1, 5]))) for _ in range(6_000)]
    vectors += [vectors[0]] * 60 + [vectors[1]] * 5
    rows = [(i * 3, v) for i, v in enumerate(vectors)]
    rows += [(None, vectors[2]), (9_000_000, None), (9_000_020, []), (9_000_040, [0.0] * size), (9_000_060, [float("nan")] * size), (9_000_080, [1.0, None]), (9_000_100, [2.0, 1.0]), (0, vectors[5])]
    table = spark.createDataFrame([(i, v, "own", "own") for i, v in rows], VECTORS).repartition(5)
    got = bit_codes.nearest_vectors(spark, table, F.col("vec_id") % 60 == 0, k=20).collect()
    want = nearest(rows, 20, lambda i: i % 60 == 0)
    assert len(got) == 20 * len(want)
    by_query = {}
    for r in got:
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = total = 0
    for i, near in want.values():
        if i:  # two rows share id 0
            found = sorted(by_query[i])
            assert [r for r, _, _ in found] == list(range(1, 21))
            hits += len({v for _, v, _ in found} & {v for v, _ in near})
            total += 20
            for (_, v, s), (w, t) in zip(found, near):
                assert s <= t + 1e-9
    assert hits >= 0.99 * total and len(by_query[0]) == 40


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [2.0, 0.0], "", ""), (20, [3.0], "", "")], VECTORS)
    got = bit_codes.nearest_vectors(spark, table, F.col("vec_id") % 20 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(20, 1, 2, 6.0), (20, 2, 1, 3.0)]
    assert bit_codes.nearest_vectors(spark, table.limit(0), F.lit(True)).collect() == []
    assert bit_codes.nearest_vectors(spark, table, F.lit(False)).collect() == []
