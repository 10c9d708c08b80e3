"""Text operators against plain versions, on small rows made up for these tests."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratings_lakehouse.llm import decontaminate, mixing, personal_data, sharding, simhash, suffix_tree, token_files, toxicity

DOC = "doc_id bigint, text string, source string, n_words string, __key string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def odd_texts():
    """Made-up texts: null, empty, short, repeated, very long, with odd white space and letters."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 4)))
    base = [" ".join(word() for _ in range(60)) for _ in range(12)]
    near = [b + " tail" for b in base[:4]] + [b.upper() for b in base[:3]]
    return [None, "", " \t\n", "One", "two words", "a b c\x0bd", *base, *base[:5], *near, " ".join(word() for _ in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "own", "own") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[7], (None, "two words", "s1", None, None)], DOC).repartition(3)


def test_simhash_groups_are_the_linked_fingerprints(spark, docs):
    got = simhash.near_duplicates(spark, docs).collect()

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    texts = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: plain(r.text) for r in texts}
    assert len(got) == len(texts) and all(r.fingerprint % 2**64 == prints[r.doc_id] for r in got)
    group = {p: p for p in prints.values()}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    first = {}
    for i, p in prints.items():
        if i is not None:
            first[group[p]] = min(i, first.get(group[p], i))
    assert all(r.component_id == first[group[prints[r.doc_id]]] for r in got)
    kept = simhash.one_of_each_group(spark, docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(first.values())


def test_one_row_of_each_group_stays_without_ids_and_with_repeated_ones(spark):
    text = lambda seed: " ".join(random.Random(seed).choices("abcdefghijklmnop", k=80))
    kept = lambda rows: sorted((r.doc_id or 0, r.text) for r in simhash.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert kept([(None, text(i % 20)) for i in range(40)]) == sorted((0, text(i)) for i in range(20))
    assert kept([(None, text(0)), (1, text(1))]) == [(0, text(0)), (1, text(1))]
    # The second text of id 2 is a copy of the one of id 1.
    assert kept([(1, text(1)), (2, text(2)), (2, text(1)), (None, text(2))]) == [(1, text(1)), (2, text(2))]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_reach_every_fingerprint_in_the_radius(spark, radius):
    rng = random.Random(radius)
    centre = [rng.getrandbits(64) for _ in range(3)]
    near = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centre for _ in range(12)]
    prints = {p - 2**64 if p >> 63 else p for p in near}
    links = simhash.near_fingerprints(spark, spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), radius).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= radius for r in links)
    label = {p: p for p in prints}
    want = dict(label)
    for _ in prints:
        for r in links:
            label[r.a] = label[r.b] = min(label[r.a], label[r.b])
        for a in prints:
            for b in prints:
                if ((a ^ b) % 2**64).bit_count() <= radius:
                    want[a] = want[b] = min(want[a], want[b])
    assert label == want


def test_benchmark_hits_match_a_search_of_all_windows(spark, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    texts = [r.text for r in docs.select("text").collect() if r.text]
    passage = lambda t, a, n: " ".join(words(t)[a : a + n])
    longest = max(texts, key=len)
    items = [(1, passage(longest, 100, 40)), (2, "Two, WORDS"), (3, passage(texts[5], 0, 13)), (4, None), (5, "..."), (3, "one"), (None, passage(longest, 120, 13))]
    got = decontaminate.benchmark_hits(spark, docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    text_of = {r.doc_id: r.text for r in docs.collect()}
    for r in got:
        mine, hit, found = words(text_of[r.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(13, len(w))
            for i in range(len(w) - n + 1 if w else 0):
                for j in range(len(mine) - n + 1):
                    if mine[j] == w[i] and mine[j : j + n] == w[i : i + n]:
                        hit |= set(range(j, j + n))
                        found |= {str(item)} - {"None"}
        assert (r.n_words, r.n_hit, r.item_ids, r.n_items) == (len(mine), len(hit), sorted(found), len(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(mine))


def test_settling_keeps_totals_and_chances():
    rng = np.random.default_rng(0)
    sizes, chances = rng.lognormal(5, 1, 200).round(), np.full(200, 0.3)
    runs = np.array([mixing.settle(sizes, chances, land=True, seed=i) for i in range(200)])
    assert np.isin(runs, (0, 1)).all() and np.abs(runs.sum(1) - 60).max() <= 2
    assert np.abs(runs @ sizes / (chances @ sizes) - 1).max() < 0.05
    assert np.abs(runs.mean(0) - 0.3).max() < 0.15


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), "abcd"[min(3, i % 7)] if i % 7 < 6 else None, None, None) for i in range(6_000)]
    docs = spark.createDataFrame(rows, DOC)
    got = mixing.mixed(spark, docs).toPandas()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("source_size", "first"), own=("size", "sum"))
    assert (by["size"] == by["own"]).all() and (by["target"] <= 2 * by["size"] + 1e-6).all()
    assert math.isclose(by["target"].sum(), 1.5 * by["size"].sum(), rel_tol=1e-9)
    assert ((by["taken"] - by["target"]).abs() <= 60).all() and (got["taken"] <= 2 * got["size"]).all()
    again = mixing.mixed(spark, docs.repartition(5)).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))
    mix = mixing.take_mix(spark, docs)
    assert mix.columns == docs.columns and mix.count() == got["copies"].sum()


def test_shards_stay_within_the_limit(spark, docs):
    rows = sharding.sharded(spark, docs, most_bytes=1_000).select("doc_id", "text", "n_bytes", "shard", "shard_bytes").collect()
    assert len(rows) == docs.count()
    sizes, count = Counter(), Counter()
    for r in rows:
        assert r.n_bytes == len((r.text or "").encode())
        sizes[r.shard] += r.n_bytes
        count[r.shard] += 1
    assert all(n <= 1_000 or count[s] == 1 for s, n in sizes.items())
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)
    assert {r.shard for r in sharding.sharded(spark, docs, most_bytes=1 << 30).collect()} == {""}


def test_token_files_round_trip(spark, docs, scratch_dir):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(spark, docs, f"{scratch_dir}/tokens", tokenizer=path, end_id=2)
    got = sorted(token_files.read_documents(spark, f"{scratch_dir}/tokens", tokenizer=path).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(path), 0
    for r, d in zip(got, sorted(docs.collect(), key=lambda d: (d.doc_id is not None, d.doc_id)), strict=True):
        ids = [*plain.encode(d.text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (d.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_language_model_counts_and_contexts(spark, docs):
    # Made-up sentences in which the second word follows from the first.
    pairs = spark.createDataFrame([(" ".join(random.Random(i).choices(["red fox", "blue sky", "old oak"], k=50)),) for i in range(200)], "text string")
    tree = suffix_tree.train(spark, pairs)
    r = suffix_tree.scores(spark, spark.createDataFrame([(1, "new Red fox blue sky"), (2, None)], "doc_id int, text string"), tree, "doc_id").orderBy("doc_id").collect()
    count = Counter(w for row in pairs.collect() for w in [*row.text.split(), "</>"])
    total, distinct = sum(count.values()), len(count)
    base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ["new", "red", "fox", "blue", "sky", "</>"])
    assert (tree.tokens, r[0].n_tokens, r[0].n_known, r[1].n_tokens) == (total, 6, 5, 1)
    assert math.isclose(r[0].base_score, base, rel_tol=1e-9) and r[0].score > base + 1


def test_language_model_learns_rare_pairs_in_a_large_corpus(spark):
    rng = random.Random(2)
    filler = [(" ".join(rng.choices("abcdefghij", k=1_000)),) for _ in range(600)]
    tree = suffix_tree.train(spark, spark.createDataFrame([*filler, *[("a grey heron b",)] * 4], "text string"))
    r = suffix_tree.scores(spark, spark.createDataFrame([(1, "grey heron"), (2, "heron grey")], "doc_id int, text string"), tree, "doc_id").orderBy("doc_id").collect()
    assert math.isclose(r[0].base_score, r[1].base_score) and r[0].score > r[1].score + 2


def test_personal_data_spans(spark):
    # Made-up contact data and credentials.
    text = "x.a@b.co_c@d.org 1.2.3.4.5 999.1.1.1, 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 +12"
    spans = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.fixed_spans(text)]
    assert spans == [("email", "x.a@b.co"), ("email", "_c@d.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = [(1, text), (2, None), (3, "")] + [(i, f"an {'ab' * (i % 3)} password=k3j{i}ab9 and ratio: steady") for i in range(4, 60)]
    got = {r.doc_id: r for r in personal_data.find_spans(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got[1].base) == 5 and not got[2].spans and not got[3].spans
    assert all([s.kind for s in got[i].spans] == ["secret"] for i in range(4, 60))


def test_secrets_are_found_whole_at_any_length(spark):
    # Made-up credentials.
    long, card = "0f3a9c7e" * 64, "a" * 250 + "4111111111111111" + "b2" * 20
    cases = {1: (f"secret={long} end", [long]), 2: ("my pin: 1234 is new", ["1234"]), 3: (f"see http://a.example/{'x/' * 150}?token=k3j4ab9x1 now", ["k3j4ab9x1"]), 4: (f"key={card}", ["a" * 250, "b2" * 20])}
    rows = [(i, text) for i, (text, _) in cases.items()] + [(i, f"password=k3j{i}ab9 and pin: {i}77 and ratio: steady") for i in range(10, 60)]
    got = {r.doc_id: r.spans for r in personal_data.find_spans(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, (text, want) in cases.items():
        assert [text[s.start : s.end] for s in got[i] if s.kind == "secret"] == want
    assert personal_data.candidates("a ratio: 1234", []) == []


def test_toxicity_learns_words_and_their_inflections(spark):
    rng, words = random.Random(5), [f"w{i}" for i in range(200)]
    rows = []
    for i in range(1_500):  # made-up insults
        bad = i % 6 == 0
        rows.append((i, " ".join(rng.choices(words, k=30) + ([rng.choice(["grobbel", "fnark"]) + rng.choice(["er", "ing", "s"])] if bad else [])), int(bad)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(spark, table.where("doc_id % 4 > 0"), table.select("doc_id", "toxic").where("doc_id % 4 > 0"))
    held = table.where("doc_id % 4 = 0").select("toxic", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == (r.toxic == 1) for r in held]) > 0.98
    empty = toxicity.train(spark, table, table.select("doc_id", "toxic").limit(0))
    assert {r[0] for r in table.select(toxicity.toxicity(F.col("text"), empty)).distinct().collect()} == {0.5}


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert simhash.near_duplicates(spark, none).isEmpty() and simhash.one_of_each_group(spark, none).isEmpty()
    assert decontaminate.benchmark_hits(spark, none, benchmark).isEmpty()
    assert decontaminate.without_contaminated(spark, docs, benchmark).count() == docs.count()
    assert mixing.mixed(spark, none).isEmpty() and sharding.sharded(spark, none).isEmpty()
    assert suffix_tree.scores(spark, docs, suffix_tree.train(spark, none), "doc_id").count() == docs.count()
    assert personal_data.find_spans(spark, none).isEmpty()


def test_equal_runs_are_counted_without_a_count_for_each():
    context, shorter = np.array([7, 5, 7], np.uint64), np.array([1, 2, 1], np.uint64)
    _, contexts, _, n = suffix_tree._summed(context, shorter, np.ones(1, np.int32))
    assert dict(zip(contexts.tolist(), n.tolist())) == {7: 2, 5: 1} and n.dtype == np.int32
