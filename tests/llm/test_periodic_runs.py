"""Periodic runs against a plain search, on texts made up for these tests."""

import random
import re

from ratings_lakehouse.llm import periodic_runs


def plain_runs(words):
    """All runs by trying each period at each word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            part = words[start : start + length]
            shorter = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "A a A a A a A a A a", "é é é é é é é é", "\x0bno\x0cno no\rno no no no\t"]
    for _ in range(250):
        words = []
        while len(words) < rng.choice([5, 20, 120]):
            words += [rng.choice("abcdé"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 11))] * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(" ".join(words) + rng.choice(["", " ", "\n"]))
    long = [str(rng.random()) for _ in range(3_000)]
    return [*texts, " ".join(long * 5), " ".join(long), *texts[:20]]


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i if i else None, t, "own", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, row int").repartition(3)
    got = {r.row: r for r in periodic_runs.periodic_runs(docs.drop("runs"), "row").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1_000 else [(0, 15_000, 3_000)] if len(words) == 15_000 else []
        assert [tuple(r) for r in got[i].runs] == runs, text
        again = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in again)


def test_no_documents_give_no_rows(spark):
    assert periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id bigint, text string"), "doc_id").collect() == []
