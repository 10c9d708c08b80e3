"""Near vectors against all pairs, and linked tool calls, on small made-up rows."""

import json

import numpy as np

from ratings_lakehouse.llm.cover_tree import near_vectors
from ratings_lakehouse.llm.tool_calls import link_tool_calls


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(scale=[0.01, 0.2, 0.5][i % 3], size=8)).tolist()) for i in range(600)]
    rows += [(600 + i, rows[3][1]) for i in range(40)] + [(700, None), (701, []), (702, [0.0] * 8), (703, [1.0] * 7 + [float("nan")]), (704, [1.0, None])]
    got = {r.vec_id: r for r in near_vectors(spark, spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    good = [r for r in rows if r[0] < 700]
    x = np.array([v for _, v in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked, ids = x @ x.T >= 0.9, np.array([i for i, _ in good])
    label = ids.copy()
    for _ in ids:
        label = np.where(linked, label, 10**6).min(axis=1)
    assert [got[i].n_links for i in ids] == (linked.sum(1) - 1).tolist()
    assert [got[i].component_id for i in ids] == label.tolist()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(700, 705))


def test_no_vectors(spark):
    assert near_vectors(spark, spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "name string, parameter string, type string, required boolean")
    call = lambda i, a: (i, "find", a)
    calls = [call("a", '{"q":"x", "n": 2}'), call("b", '{"q":"$a"}'), call("c", '{"n":"two","z":{"b":1,"a":[]}}'), call("d", '{"q":"$e"}'), call("e", '{"q":"$d"}'), call("a", "[1]")]
    messages = spark.createDataFrame(
        [(1, 0, "assistant", None, calls, None), (1, 1, "tool", 'say "hi"', None, "a"), (1, 2, "tool", "2", None, "b"), (1, 3, "tool", "?", None, "zz"), (None, 0, "assistant", "", [(None, None, None)], None)],
        "conv_id bigint, turn int, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string",
    )
    got = {(r.conv_id, r.turn, r.position): r for r in link_tool_calls(spark, messages, tools).collect()}
    at = lambda i: got[1, 0, i]
    assert at(0).record == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"say \\"hi\\""}' and at(0).valid
    assert (at(0).level, at(1).level, at(3).level, at(1).result_turn) == (0, 1, None, 2)
    assert at(2).problems == ["no result", "missing q", "type of n", "unknown z"]
    assert '"z":{"a":[],"b":1}' in at(2).record and "needs itself" in at(4).problems and "repeated id" in at(5).problems
    assert got[1, 3, 0].problems == ["no call"] and len(got) == 8
    assert all(json.loads(r.record) for r in got.values())
    assert link_tool_calls(spark, messages.limit(0), tools).isEmpty()
