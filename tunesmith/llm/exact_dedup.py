"""Exact duplicates: one document of every group of identical texts stays.

Documents are grouped by the 128-bit hash of their text. The text itself is a
second grouping key, so members of a hash group are told apart by their bytes
and a collision of the hash can't merge different texts. Copies are combined
before the shuffle: a text with a million copies crosses it once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.text import doc_texts
from tunesmith.session import new_run_folder


def content_hash(text: Column) -> Column:
    """128 bits of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, keep: str = "smallest", hashed=content_hash) -> DataFrame:
    """The group of every document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` says whether the ``smallest`` or the ``largest`` ``doc_id`` of a
    group stays. A null text counts as the empty one, and all empty texts are
    one group. Rows that share a ``doc_id`` and a text are each returned. A row
    without ``doc_id`` stays only if its whole group has none (then ``keep_id``
    is null and every row of it is kept). An empty table gives an empty result.
    """
    spark = docs.sparkSession
    choose = {"smallest": F.min, "largest": F.max}[keep]
    texts = doc_texts(docs).withColumn("hash", hashed(F.col("text")))
    folder = new_run_folder(spark, "exact-groups")
    (texts.groupBy("hash", "text")
        .agg(choose("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .write.parquet(folder))
    groups = spark.read.parquet(folder)
    collided = groups.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")

    plain = texts.select("doc_id", "hash")
    keys = ["hash"]
    if collided.limit(1).count():
        # Different texts share a hash: tell their documents apart by the longer hash as well.
        plain = texts.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
        keys.append("text_sha256")
    return plain.join(groups, keys).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256")


def drop_exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each text, that of the ``smallest`` or ``largest`` ``doc_id``.

    Rows that share a ``doc_id`` but not the text are judged apart. Of rows that
    share both, and of those of a text that has no ``doc_id`` at all, any one stays.
    """
    groups = exact_groups(docs, keep)
    copies = groups.where(~F.col("kept")).select("doc_id", "text_sha256")
    # Columns are named through their own table, as those of docs may have any name.
    text = F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256)
    left = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"]) & (text == copies["text_sha256"]), "left_anti")
    tied = groups.where("kept and group_size > 1").groupBy("text_sha256") \
        .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("text_sha256")
    if not tied.limit(1).count():
        return left
    # Their ids don't tell these rows apart.
    name = "_" * (1 + max(map(len, docs.columns)))  # a column that docs doesn't have
    one = left.join(tied, text == tied["text_sha256"], "left_semi").withColumn(name, text).dropDuplicates([name]).drop(name)
    return left.join(tied, text == tied["text_sha256"], "left_anti").unionByName(one)
