"""Jobs over a folder of Parquet tables: each reads its whole table and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_lakehouse.llm import bit_codes, cover_tree, decontaminate, mixing, periodic_runs, personal_data, prefix_trie, sharding, simhash, suffix_tree, token_files, toxicity
from ratings_lakehouse.sources.tables import read_table
from ratings_lakehouse.workspace import new_job_dir

#: Scores from here on call a text toxic.
TOXIC_FROM = 0.3


def _fold(folds: int) -> Column:
    """A fixed fold number of each doc_id; -1 without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes: doc_id, size, source_size, target, taken, copies."""
    mix = mixing.mixed(spark, read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document by a model that has seen the labels of three folds of four: doc_id, held_out, score, predicted."""
    docs, held_out = read_table(spark, sf_dir, "documents"), _fold(4) == 2
    model = toxicity.train(spark, docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: doc_id, fingerprint as 16 hexadecimal digits, component_id."""
    found = simhash.near_duplicates(spark, read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document: doc_id, n_bytes, shard, shard_bytes, shard_docs."""
    return sharding.sharded(spark, read_table(spark, sf_dir, "documents")).select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_docs")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, n_items, items_sha256 of the comma-joined item ids, contaminated."""
    hits = decontaminate.benchmark_hits(spark, read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def token_files_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token files and describe each from what the files hold: doc_id, start, n_tokens, ids_crc32."""
    tokenizer, folder = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), new_job_dir(spark, "token-files")
    token_files.write_tokens(spark, read_table(spark, sf_dir, "documents"), folder, tokenizer=tokenizer, end_id=2)
    return token_files.read_documents(spark, folder, tokenizer=tokenizer)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each document by a model that has read nine folds of ten.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    word frequency alone) and score.
    """
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", _fold(10) == 0)
    tree = suffix_tree.train(spark, docs.where(~F.col("held_out")))
    found = suffix_tree.scores(spark, docs, tree, "doc_id", "held_out")
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: doc_id, counts of emails, IP addresses, cards and phones, and where all spans lie.

    base_sha256 is the digest of the spans that have a fixed form, written like
    spans: kind:start:end in order of start, comma-joined.
    """
    found = personal_data.find_spans(spark, read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings within cosine 0.9: vec_id, n_links, component_id, kept."""
    return cover_tree.near_vectors(spark, read_table(spark, sf_dir, "embeddings"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of docs (doc_id, text): doc_id, n_runs, start, length, period and exponent_milli of the longest, and two digests.

    runs_sha256 covers a line `start,length,period` for each run, and
    collapsed_sha256 the text in which each run is cut to its first period.
    """
    found = periodic_runs.periodic_runs(docs, "doc_id")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def nearest_vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one: query_id, rank, vec_id, score."""
    return bit_codes.nearest_vectors(spark, read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def prefix_trie_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations, with ends_sha256 over the ids of those that end at each node."""
    trie = prefix_trie.prefix_trie(spark, turns, conversations)
    digests = prefix_trie.end_digests(trie)
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
