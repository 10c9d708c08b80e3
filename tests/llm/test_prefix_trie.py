"""The conversation trie against nested dictionaries, on conversations made up for these tests."""

import random

import pytest

from ratings_lakehouse.llm import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth string, key string"


def plain_nodes(conversations):
    """{(smallest id, depth): (parent's smallest id, members, children, leaves, saved, ended ids)} from sets of beginnings."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    parents = {node[:-1] for node in members if node}
    out = {}
    for node, convs in members.items():
        children = [o for o in below[node] if len(o) == len(node) + 1]
        leaves = sum(o not in parents for o in below[node])
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in below[node] if o)
        parent = min(members[node[:-1]]) if node else None
        out[min(convs), len(node)] = (parent, len(convs), len(children), leaves, saved, sorted(c for c in convs if len(conversations[c]) == len(node)))
    return out


@pytest.mark.parametrize("shard", [3, 4_096])
def test_nodes_equal_plain_beginnings(spark, shard):
    rng = random.Random(9)
    conversations = {i * 7 % 101: [(rng.choice(["user", "a"]), rng.choice(["", "x", "éé", "𝄞"])) for _ in range(rng.randint(0, 5))] for i in range(90)}
    conversations[500] = [("user", str(i)) for i in range(300)]
    conversations[11_000] = conversations[500][:]
    rows = [(c, n if n else None, r or None, t or None, "own", "own") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", None, None)], TURNS).repartition(4)
    trie = prefix_trie.prefix_trie(spark, turns, spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"), shard=shard)
    want, got = plain_nodes(conversations), trie.nodes.collect()
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in got} == {k: v[:5] for k, v in want.items()}
    ended = {}
    for r in trie.ends.orderBy("shard").collect():
        ended.setdefault((r.conv_id, r.depth), []).extend(r.ended)
    assert ended == {k: v[5] for k, v in want.items() if v[5]}


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(spark):
    rows = [(1, 1, "user", "hi", "", "")] * 2 + [(2, 1, "user", "hi", "", "")]
    nodes = prefix_trie.prefix_trie(spark, spark.createDataFrame(rows, TURNS)).nodes.collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in nodes} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert prefix_trie.prefix_trie(spark, spark.createDataFrame([], TURNS)).nodes.collect() == []
