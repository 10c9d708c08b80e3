"""All pairs of vectors within a cosine threshold, by dual traversal of cover trees.

On the unit sphere a cosine threshold is a distance. Vectors go to the nearest
of some pivots, and each cell is cut into blocks of bounded size. A block's
cover tree has nested levels of nodes whose radii halve. Two trees are walked
together: two nodes farther apart than the threshold and their radii hold no
link, two nodes close enough to each other link with all they cover, and only
the rest is opened up. So a large group of near copies costs no more than its
nodes, and links are counted without being listed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.graph import connected_components
from ratings_lakehouse.llm.store import stored

#: Radii of the levels above the vectors themselves.
RADII = (1 / 8, 1 / 4, 1 / 2)
#: Vectors in a block at most, on average.
BLOCK = 3_000
PIVOTS = 64
#: Pairs compared at once.
PAIRS = 500_000
#: More than the rounding errors of distances in single precision.
SLACK = 2e-3


@dataclass
class Level:
    """Nodes of one radius: the vector at the centre, the farthest one covered, how many rows are covered, and the nodes below."""

    centre: np.ndarray
    radius: np.ndarray
    mass: np.ndarray
    parent: np.ndarray  #: of each node of the level below
    children: np.ndarray  #: nodes below, in the order of their parents
    first: np.ndarray  #: where each node's children start


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def build(vectors: np.ndarray, mass: np.ndarray) -> list[Level]:
    """Levels of the cover tree of unit vectors, from the vectors up; mass is how many rows each stands for."""
    n = len(vectors)
    none = np.zeros(0, dtype=int)
    levels = [Level(np.arange(n), np.zeros(n), mass, none, none, none)]
    single = vectors.astype(np.float32)
    near = _distance(single @ single.T)
    over = np.arange(n)  # the node of the last level that covers each vector
    for radius in RADII:
        below = levels[-1].centre
        parent, centres = np.full(len(below), -1), []
        for i in range(len(below)):
            if parent[i] < 0:
                parent[(parent < 0) & (near[below[i], below] <= radius)] = len(centres)
                parent[i] = len(centres)
                centres.append(below[i])
        centre = np.array(centres, dtype=int)
        over = parent[over]
        far = np.zeros(len(centre))
        np.maximum.at(far, over, near[centre[over], np.arange(n)])
        far[np.bincount(over, minlength=len(centre)) == 1] = 0
        first = np.concatenate([[0], np.cumsum(np.bincount(parent, minlength=len(centre)))])
        levels.append(Level(centre, far, np.bincount(over, mass, len(centre)).astype(np.int64), parent, np.argsort(parent, kind="stable"), first))
    return levels


class _Side:
    """What one of two walked trees gathers."""

    def __init__(self, levels: list[Level]):
        self.links = [np.zeros(len(x.centre), dtype=np.int64) for x in levels]
        self.whole = [np.zeros(len(x.centre), dtype=bool) for x in levels]

    def down(self, levels: list[Level], offset: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Links of each vector, and edges that join what a node covers where all of it links to one vector."""
        edges = []
        for k in range(len(levels) - 1, 0, -1):
            parent = levels[k].parent
            self.links[k - 1] += self.links[k][parent]
            joined = self.whole[k][parent]
            self.whole[k - 1] |= joined
            edges.append(np.stack([levels[k - 1].centre[joined], levels[k].centre[parent[joined]]]) + offset)
        return self.links[0], edges


def _children(level: Level, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return level.first[nodes], level.first[nodes + 1] - level.first[nodes]


def walk(a: tuple[np.ndarray, list[Level]], b: tuple[np.ndarray, list[Level]], cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of b that each vector of a links to, the reverse, and edges that connect what links.

    In the edges, vectors of b are numbered after those of a.
    """
    (va, la), (vb, lb) = a, b
    limit, sides, edges = float(np.sqrt(2 - 2 * cosine)), (_Side(la), _Side(lb)), []
    top = len(la) - 1

    def sort_out(k: int, i: np.ndarray, j: np.ndarray, apart: np.ndarray) -> tuple[int, np.ndarray, np.ndarray] | None:
        reach = la[k].radius[i] + lb[k].radius[j]
        whole = apart + reach <= limit - SLACK
        for side, x, y, level in ((sides[0], i[whole], j[whole], lb[k]), (sides[1], j[whole], i[whole], la[k])):
            side.links[k] += np.bincount(x, level.mass[y], len(side.links[k])).astype(np.int64)
            side.whole[k][x] = True
        edges.append(np.stack([la[k].centre[i[whole]], lb[k].centre[j[whole]] + len(va)]))
        maybe = ~whole & (apart <= limit + reach + SLACK)
        return k, i[maybe], j[maybe]

    open_ = []
    ca, cb = va[la[top].centre].astype(np.float32), vb[lb[top].centre].astype(np.float32)
    for at in range(0, len(ca), 512):
        apart = _distance(ca[at : at + 512] @ cb.T)
        i, j = np.nonzero(apart <= limit + la[top].radius[at : at + 512, None] + lb[top].radius + SLACK)
        open_.append(sort_out(top, i + at, j, apart[i, j]))
    while open_:
        k, i, j = open_.pop()
        if not len(i):
            continue
        if k == 0:
            linked = np.einsum("ij,ij->i", va[i], vb[j]) >= cosine
            i, j = i[linked], j[linked]
            sides[0].links[0] += np.bincount(i, lb[0].mass[j], len(va)).astype(np.int64)
            sides[1].links[0] += np.bincount(j, la[0].mass[i], len(vb)).astype(np.int64)
            edges.append(np.stack([i, j + len(va)]))
            continue
        (fa, na), (fb, nb) = _children(la[k], i), _children(lb[k], j)
        ends = np.cumsum(na * nb)
        if ends[-1] > PAIRS and len(i) > 1:
            half = len(i) // 2
            open_ += [(k, i[:half], j[:half]), (k, i[half:], j[half:])]
            continue
        pair = np.repeat(np.arange(len(i)), na * nb)
        place = np.arange(ends[-1]) - np.repeat(ends - na * nb, na * nb)
        i, j = la[k].children[fa[pair] + place // nb[pair]], lb[k].children[fb[pair] + place % nb[pair]]
        if k == 1:
            open_ += [(0, i[at : at + PAIRS], j[at : at + PAIRS]) for at in range(0, len(i), PAIRS)]
        else:
            apart = _distance(np.einsum("ij,ij->i", va[la[k - 1].centre[i]], vb[lb[k - 1].centre[j]]))
            open_.append(sort_out(k - 1, i, j, apart))
    links_a, more_a = sides[0].down(la, 0)
    links_b, more_b = sides[1].down(lb, len(va))
    return links_a, links_b, np.concatenate([*edges, *more_a, *more_b], axis=1)


def _smallest(n: int, edges: np.ndarray) -> np.ndarray:
    """The smallest number connected to each of n."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[edges[0]], label[edges[1]])
        new = label.copy()
        np.minimum.at(new, edges[0], low)
        np.minimum.at(new, edges[1], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _unit(rows: pd.Series, size: int) -> np.ndarray:
    vectors = np.zeros((len(rows), size))
    for i, row in enumerate(rows):
        vectors[i, : len(row)] = row
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(spark: SparkSession, vectors: DataFrame, *, cosine: float = 0.9) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine is at least `cosine`, in double precision.

    Returns one row per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable by links, its own included) and
    kept (whether that is its own). Null, empty and zero vectors and those with
    a null or non-finite component link with nothing. A shorter vector counts
    as ending in zeros. Rows that repeat an id are vectors of their own.
    """
    usable = F.coalesce(F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    rows = stored(spark, vectors.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("key"), F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    distinct = stored(spark, rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("mass"), F.first("embedding").alias("embedding")), "distinct-vectors")
    count, size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not count:
        return alone

    pivots = _unit(distinct.orderBy("key").limit(PIVOTS).toPandas()["embedding"], size)

    @F.pandas_udf("struct<cell:int,apart:double>")
    def nearest(embedding: pd.Series) -> pd.DataFrame:
        to = _unit(embedding, size) @ pivots.T
        return pd.DataFrame({"cell": to.argmax(axis=1), "apart": _distance(to.max(axis=1))})

    placed = stored(spark, distinct.select("key", "mass", "embedding", nearest("embedding").alias("at")).select("key", "mass", "embedding", "at.*"), "cells")
    cells = placed.groupBy("cell").agg(F.max("apart").alias("radius"), F.ceil(F.count("*") / BLOCK).alias("blocks")).orderBy("cell").toPandas()  # PIVOTS rows at most
    between = _distance(pivots[cells["cell"]] @ pivots[cells["cell"]].T)
    reach = np.sqrt(2 - 2 * cosine) + cells["radius"].to_numpy()[:, None] + cells["radius"].to_numpy() + SLACK
    near_cells = [(int(cells["cell"][i]), int(cells["cell"][j])) for i, j in zip(*np.nonzero(between <= reach)) if i <= j]
    # Small cells share a block only with themselves, so a cell is cut where it is large and whole where it is not.
    blocks = placed.join(F.broadcast(spark.createDataFrame(cells[["cell", "blocks"]])), "cell").withColumn("cut", F.pmod(F.hash("key"), "blocks"))

    def plant(block: pd.DataFrame) -> pd.DataFrame:
        units = _unit(block["embedding"], size)
        tree = pickle.dumps((block["key"].to_numpy(), units.astype(np.float64), build(units, block["mass"].to_numpy())), protocol=5)
        return pd.DataFrame({"cell": block["cell"].iloc[:1], "cut": block["cut"].iloc[:1], "tree": [tree]})

    trees = stored(spark, blocks.groupBy("cell", "cut").applyInPandas(plant, "cell int, cut bigint, tree binary"), "trees")
    pairs = spark.createDataFrame(near_cells, "cell int, other int")
    names = trees.select(F.col("cell").alias("other"), F.col("cut").alias("other_cut"))
    meeting = trees.select("cell", "cut").join(pairs, "cell").join(names, "other").where("cell < other or cut <= other_cut")
    right = trees.select(F.col("cell").alias("other"), F.col("cut").alias("other_cut"), F.col("tree").alias("other_tree"))
    both = meeting.join(trees, ["cell", "cut"]).join(right, ["other", "other_cut"]).select("tree", "other_tree")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, two in zip(batch["tree"], batch["other_tree"]):
                (keys, units, levels), (other_keys, other_units, other_levels) = pickle.loads(one), pickle.loads(two)
                links, other_links, edges = walk((units, levels), (other_units, other_levels), cosine)
                if one == two:
                    other_links = np.zeros_like(other_links)
                names = np.concatenate([keys, other_keys])
                yield pd.DataFrame({"key": names, "links": np.concatenate([links, other_links]), "to": names[_smallest(len(names), edges)]}).query("links > 0 or key != to")

    found = stored(spark, both.mapInPandas(compare, "key bigint, links bigint, to bigint"), "vector-links")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(spark, found.where("key <> to").select(F.col("key").alias("a"), F.col("to").alias("b")))
    named = distinct.select("key", "first_id").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed_rows = rows.select("vec_id", "key").join(named.join(firsts, "component").select("key", "component_id"), "key", "left").join(links, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return placed_rows.select("vec_id", F.greatest(F.lit(0), F.coalesce("links", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
