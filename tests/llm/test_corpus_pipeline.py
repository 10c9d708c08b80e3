"""Every stage of the corpus pipeline on documents made up for these tests."""

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """600 clean documents, 150 with a made-up insult, copies of one of them, and some that quote a benchmark item."""
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    words = [f"w{i}" for i in range(3_000)]
    text = lambda: " ".join(rng.choices(words, k=40))
    item = " ".join(rng.choices(words, k=30))
    texts = [text() for _ in range(600)] + [f"{text()} grobbel" for _ in range(150)]
    texts += [texts[0]] * 20 + [f"{text()} {item}" for _ in range(5)] + [None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(600 <= i < 750)) for i in range(750)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def documents(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    assert ids(corpus_pipeline.drop_toxic(spark, documents(spark, folder), folder)) == [*range(600), *range(750, 777)]


@pytest.mark.parametrize("toxic", [None, 0, 1])
def test_labels_that_teach_nothing_reject_nothing(spark, folder, tmp_path, toxic):
    rows = [] if toxic is None else [(i, 1, toxic) for i in range(50)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, folder)
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()


def test_one_of_each_group_and_no_quotes_of_the_benchmark_stay(spark, folder):
    docs = documents(spark, folder)
    single = ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder))
    assert len({0, *range(750, 770)} & set(single)) == 1 and len({775, 776} & set(single)) == 1 and len(single) == 756
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == [*range(770), 775, 776]


def test_all_stages_give_every_taken_document_a_shard(spark, folder):
    shards = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "source", "shard"} <= set(shards.columns)
    left = set(ids(shards))
    assert not left & {*range(600, 750), *range(770, 775)} and len(left) > 400
    assert shards.where("shard is null").isEmpty()
