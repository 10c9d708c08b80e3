"""The trie of conversation beginnings, from vertical bitmaps.

Conversations are dealt into shards by ranges of their ids. A shard keeps, for
each position and turn, the set of its conversations that have this turn there,
as a bitmap. From the set of all its conversations the shard goes down depth
first: what a node's set has in common with such a posting is a child.

Nodes of all shards with the same turns are one node. It belongs to the first
shard that has it, the one with its smallest conversation, and that shard also
has every node above it. So shards can sum up what lies below each node from
their own nodes alone, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm.store import stored

LOCAL = "shard bigint, node int, parent int, depth bigint, key binary, first bigint, members bigint, size bigint, ends array<bigint>"
SUMMED = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


@dataclass
class PrefixTrie:
    nodes: DataFrame  #: one row per node, named by conv_id (its smallest conversation) and depth
    ends: DataFrame  #: (conv_id, depth, shard, ended): ascending ids of the conversations that end at a node, for each shard


def _walk(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """Nodes of the trie of some conversations, parents first: number, parent, depth, key, smallest id, members, size, ended ids."""
    postings: list[dict[bytes, int]] = [defaultdict(int) for _ in range(max(map(len, turns)))]
    ending: dict[int, int] = defaultdict(int)
    for at, row in enumerate(turns):
        ending[len(row)] |= 1 << at
        for posting, turn in zip(postings, row):
            posting[turn] |= 1 << at
    open_, number = [((1 << len(ids)) - 1, 0, None, b"", 0)], 0
    while open_:
        members, depth, parent, key, size = open_.pop()
        ended, rest, names = members & ending[depth], members & ~ending[depth], []
        while ended:
            low = ended & -ended
            names.append(ids[low.bit_length() - 1])
            ended ^= low
        yield number, parent, depth, key, ids[(members & -members).bit_length() - 1], members.bit_count(), size, names or None
        while rest:
            one = (rest & -rest).bit_length() - 1
            turn = turns[one][depth]
            child = rest & postings[depth][turn]
            rest ^= child
            open_.append((child, depth + 1, number, hashlib.blake2b(key + turn, digest_size=16).digest(), sizes[one][depth]))
        number += 1


def _local_nodes(batches: Iterator[pa.RecordBatch], shard: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each `shard` consecutive conversations."""
    schema = pa.schema([("shard", pa.int64()), ("node", pa.int32()), ("parent", pa.int32()), ("depth", pa.int64()), ("key", pa.binary()), ("first", pa.int64()), ("members", pa.int64()), ("size", pa.int64()), ("ends", pa.list_(pa.int64()))])
    held: tuple[list, list, list] = ([], [], [])

    def nodes() -> pa.RecordBatch:
        found = zip(*((held[0][0], *node) for node in _walk(*held)))
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, schema.types)], schema=schema)
        for part in held:
            part.clear()
        return batch

    for batch in batches:
        for conv, turns, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns", "sizes"))):
            for part, value in zip(held, (conv, turns, sizes)):
                part.append(value)
            if len(held[0]) == shard:
                yield nodes()
    if held[0]:
        yield nodes()


def _summed(table: pa.Table) -> pa.Table:
    """For each node of a shard what lies below it, counting only nodes that belong to the shard."""
    table = table.sort_by("node")
    column = lambda name: table[name].to_numpy()
    own, n_convs, first = column("own"), column("n_convs"), column("first_conv")
    parent = table["parent"].fill_null(0).to_numpy()
    children = np.bincount(parent[1:], own[1:], len(parent)).astype(np.int64)
    leaves = (own & (n_convs == column("n_ended"))).astype(np.int64).tolist()
    saved = (own * (n_convs - 1) * column("size")).tolist()
    up = parent.tolist()
    for i in range(len(up) - 1, 0, -1):  # children come after their parents
        leaves[up[i]] += leaves[i]
        saved[up[i]] += saved[i]
    known = own & (column("depth") > 0)
    above = pa.array(first[parent], pa.int64(), mask=~known)
    return pa.table([first, column("depth"), above, n_convs, children, pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())],
                    names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, *, shard: int = 4_096) -> PrefixTrie:
    """Build the trie of turns (conv_id, turn, role, text), in order of turn with null first.

    A node is a distinct sequence of the first turns (role and text) of a
    conversation; the root is the empty one. `conversations` (conv_id) can name
    further conversations, which have no turns if `turns` has none for them.
    A shard has up to `shard` conversations.

    The nodes have conv_id (the smallest with this beginning), depth,
    parent_conv_id (null at the root), n_convs, n_children, n_leaves (nodes
    without children below it, itself included) and saved_tokens: the
    characters that need no second reading if each node at or below it is read
    once for all its conversations.

    Null role or text is empty. Turns of one conversation with equal numbers
    stand in a fixed order that depends on what they say; repeated rows are
    turns of their own. Rows without conv_id take no part. Without any
    conversation there are no nodes. A conversation's turns are held by one
    task, as about 40 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Two hashes over texts whose first one's length is given are as good as the texts.
    said = [F.xxhash64(F.lit(salt), F.length(role), role, text) for salt in (1, 2)]
    turn = F.struct("turn", F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in said))).alias("said"), F.length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    whole = stored(spark, whole.select("conv_id", F.col("at.said").alias("turns"), F.col("at.size").alias("sizes")), "conversations")

    local = whole.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(lambda batches: _local_nodes(batches, shard), LOCAL)
    local = stored(spark, local, "shard-nodes")
    nodes = local.groupBy("key").agg(
        F.min("first").alias("first_conv"), F.min("shard").alias("owner"), F.sum("members").alias("n_convs"), F.sum(F.greatest(F.size("ends"), F.lit(0))).alias("n_ended")
    )
    named = stored(spark, local.join(nodes, "key").withColumn("own", F.col("owner") == F.col("shard")).drop("key", "owner", "first", "members"), "named-nodes")
    summed = named.drop("ends").groupBy("shard").applyInArrow(_summed, SUMMED).groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens"))
    )
    return PrefixTrie(summed, named.where("ends is not null").select(F.col("first_conv").alias("conv_id"), "depth", "shard", F.col("ends").alias("ended")))


def end_digests(trie: PrefixTrie) -> DataFrame:
    """(conv_id, depth, ends_sha256) of each node where conversations end: the digest of their ids, ascending and comma-joined.

    The list of a node is read shard by shard, so it may have any length.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, sha.hexdigest())], ["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            out = []
            for conv, depth, ended in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ended"))):
                if (conv, depth) == node:
                    sha.update(b",")
                else:
                    if node:
                        out.append(done())
                    node, sha = (conv, depth), hashlib.sha256()
                sha.update(",".join(map(str, ended)).encode())
            if out:
                yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
        if node:
            yield done()

    lists = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "shard")
    return lists.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")
