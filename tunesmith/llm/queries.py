"""Jobs over a folder of corpus tables: ``documents``, ``labels`` and ``benchmark``.

Each takes ``(spark, base_dir)``, runs one operator over every row and whole
text of its tables, and returns a digest of what the operator found. Only the
tokenizer's folder comes from the environment (``TOKENIZER_DIR``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesmith.llm import (collocations, decontamination, exact_dedup, near_dedup, packing, pii, quality, quality_rules,
                           sharding, substring_dedup, token_files, toxicity)
from tunesmith.session import new_run_folder

TOKENIZER = "word_bpe_49k.json"


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document."""
    return pii.personal_data(corpus_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is good text, learnt from the labels that aren't held out."""
    docs = corpus_table(spark, base_dir, "documents")
    return _scored(quality.score_quality(docs, quality.fit_quality(docs, training_labels(spark, base_dir))), 0.3)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from the labels that aren't held out."""
    docs = corpus_table(spark, base_dir, "documents")
    return _scored(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, training_labels(spark, base_dir))), 0.5)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(corpus_table(spark, base_dir, "documents"), tokenizer_file(), capacity=2048, end_id=0)


def token_file_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids, written to token files in a new folder and read back."""
    folder = new_run_folder(spark, "token-files")
    token_files.write_token_files(corpus_table(spark, base_dir, "documents"), folder, tokenizer_file(), end_id=1)
    return token_files.read_token_files(spark, folder) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document; the largest id stays."""
    return exact_dedup.exact_groups(corpus_table(spark, base_dir, "documents"), keep="largest")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    hits = decontamination.benchmark_hits(corpus_table(spark, base_dir, "documents"),
                                          corpus_table(spark, base_dir, "benchmark"), window=13)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       decontamination.contaminated(20).alias("contaminated"), "longest_hit")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier documents."""
    return substring_dedup.remove_repeats(corpus_table(spark, base_dir, "documents"), window=50) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    groups = near_dedup.near_groups(corpus_table(spark, base_dir, "documents"), width=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the documents by key, and where each goes when a ninth is added."""
    return sharding.assign_shards(corpus_table(spark, base_dir, "documents"), sharding.even_tree(8), sharding.even_tree(9)) \
        .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(corpus_table(spark, base_dir, "documents"), support=100, longest=5, top=2000)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents pass quality rules with limits per language and source."""
    return quality_rules.judge_quality(corpus_table(spark, base_dir, "documents"))
