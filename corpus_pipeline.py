"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns what it keeps, with
the columns of ``docs``; the last one returns the packed pieces. A stage's
result is written as a table and read again, so that a failure later on costs
no earlier work and plans stay short. ``base_dir`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunesmith.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from tunesmith.llm.queries import corpus_table, tokenizer_file, training_labels
from tunesmith.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model fitted on the labels that aren't held out."""
    return toxicity.drop_toxic(docs, training_labels(spark, base_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs, width=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold hardly any benchmark text."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All that is left, in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``base_dir``."""
    folder, docs = new_run_folder(spark, "corpus-pipeline"), corpus_table(spark, base_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
