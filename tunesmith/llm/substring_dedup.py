"""Passages that repeat across documents, found by fixed-block anchors.

A repeated passage of at least ``window`` words holds, in the document that
has it first, at least one whole block of ``window // 2`` words that starts
at a multiple of that length. So these non-overlapping blocks are the index,
and every rolling window of a block's length probes it. Only ``window``-word
sequences around a hit can repeat; those are the few that are shuffled and
compared across documents, and overlapping repeats join up to maximal ones.

Sequences are compared by 64-bit hashes: among n different ones, two are taken
for equal with a chance of about n^2 / 2^65.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.hash_filter import HashFilter, build_filter
from tunesmith.llm.text import doc_texts, find_words, span_hashes, text_key, text_slices, word_hashes
from tunesmith.session import new_run_folder


def word_windows(data: np.ndarray, offsets: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
    """Hashes of the words and of all ``block``-word windows of a slice, and each row's first word.

    Windows that reach into the next row are included; ``inside`` tells them.
    """
    starts, ends, first = find_words(data, offsets)
    words = word_hashes(data, starts, ends)
    at = np.arange(max(0, len(words) - block + 1))
    return words, span_hashes(words, at, at + block), first


def inside(first: np.ndarray, many: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of each of the ``many`` windows of ``width`` words, and whether it lies in that row."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:many]
    return row, np.arange(many) + width <= first[1:][row]


def _hashes(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["hash"])


def index_blocks(texts: DataFrame, block: int) -> DataFrame:
    """``hash`` of every whole block of every document, and how often it occurs (``blocks``)."""

    def index(batches):
        for _, data, offsets in text_slices(batches):
            _, windows, first = word_windows(data, offsets, block)
            row, whole = inside(first, len(windows), block)
            yield _hashes(windows[whole & ((np.arange(len(windows)) - first[row]) % block == 0)])

    return texts.mapInArrow(index, "hash long").groupBy("hash").agg(F.count(F.lit(1)).alias("blocks"))


def shared_blocks(texts: DataFrame, blocks: DataFrame, block: int) -> DataFrame:
    """``hash`` of the blocks that also occur elsewhere, at any position of any document."""
    spark = texts.sparkSession
    index = spark.sparkContext.broadcast(build_filter(blocks).bits)

    def probe(batches):
        table = HashFilter(index.value)
        for _, data, offsets in text_slices(batches):
            _, windows, first = word_windows(data, offsets, block)
            row, whole = inside(first, len(windows), block)
            rolling = windows[whole & ((np.arange(len(windows)) - first[row]) % block != 0)]
            yield _hashes(np.unique(rolling[table.may_hold(rolling)]))

    probes = texts.mapInArrow(probe, "hash long").select("hash", F.lit(0).cast("long").alias("blocks"),
                                                         F.lit(1).alias("probes"))
    return blocks.select("hash", "blocks", F.lit(0).alias("probes")).union(probes) \
        .groupBy("hash").agg(F.sum("blocks").alias("blocks"), F.max("probes").alias("probes")) \
        .where("blocks > 0 and blocks + probes > 1").select("hash")


def anchored_windows(texts: DataFrame, shared: DataFrame, block: int, window: int) -> DataFrame:
    """The ``window``-word sequences that may occur elsewhere.

    All of the document's own blocks in such a sequence are shared, and so is
    the other document's block in it. Returns ``doc_id``, ``text_key``, ``start`` (the position
    of its first word), ``more`` (how many equal sequences follow at the next
    positions, as in a run of one repeated word) and ``hash``.
    """
    anchors = texts.sparkSession.sparkContext.broadcast(build_filter(shared).bits)

    def find(batches):
        table = HashFilter(anchors.value)
        for rows, data, offsets in text_slices(batches):
            words, blocks, first = word_windows(data, offsets, block)
            many = max(0, len(words) - window + 1)
            row, whole = inside(first, len(blocks), block)
            hit, own = table.may_hold(blocks), whole & ((np.arange(len(blocks)) - first[row]) % block == 0)
            hits, misses = (np.concatenate([[0], np.cumsum(x)]) for x in (hit, own & ~hit))
            row, whole = inside(first, many, window)
            low, high = slice(0, many), slice(window - block + 1, window - block + 1 + many)
            at = np.flatnonzero(whole & (hits[high] > hits[low]) & (misses[high] == misses[low]))
            found, row = span_hashes(words, at, at + window), row[at]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (found[1:] != found[:-1]) | (row[1:] != row[:-1])
            last = np.append(new[1:], True)[:len(at)]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c).take(pa.array(row[new])) for c in ("doc_id", "text_key")), pa.array((at - first[row])[new].astype(np.int32)),
                 pa.array((at[last] - at[new]).astype(np.int32)), pa.array(found[new].view(np.int64))],
                ["doc_id", "text_key", "start", "more", "hash"])

    return texts.withColumn("text_key", text_key()) \
        .mapInArrow(find, "doc_id long, text_key long, start int, more int, hash long")


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Where documents repeat a sequence of ``window`` words that starts in a document of smaller ``doc_id``.

    Returns ``doc_id``, ``text_key`` and ``passages``: word positions ``start`` and ``stop``
    (exclusive), which may overlap, for the documents that have any.
    """
    texts, block = doc_texts(docs).where("doc_id is not null"), window // 2
    spark = docs.sparkSession
    folder = new_run_folder(spark, "text-blocks")
    index_blocks(texts, block).write.parquet(f"{folder}/blocks")
    shared_blocks(texts, spark.read.parquet(f"{folder}/blocks"), block).write.parquet(f"{folder}/shared")
    found = anchored_windows(texts, spark.read.parquet(f"{folder}/shared"), block, window)
    # The first document of each sequence that several documents have; combined before the shuffle.
    firsts = found.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("first_id < last_id").select("hash", "first_id")
    return found.join(firsts, "hash").where("doc_id > first_id") \
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
            "start", (F.col("start") + F.col("more") + F.lit(window)).alias("stop"))).alias("passages"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every document without the passages that repeat one of an earlier document.

    Words are runs of characters other than ASCII white space. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words that
    stay, joined by a space). A null, empty or shorter text loses nothing, nor
    does a row without ``doc_id``. Rows that share a ``doc_id`` are each cut by
    their own text; none of them is earlier than the others.
    """

    def cut(batches):
        for batch in batches:
            ids, texts, lists = (batch.column(c) for c in ("doc_id", "text", "passages"))
            total, gone, kept = [], [], []
            for k in range(batch.num_rows):
                words = texts[k].as_py().encode().split()
                total.append(len(words))
                if lists[k].is_valid:
                    spans = lists[k].values
                    change = np.bincount(spans.field("start").to_numpy(), minlength=len(words) + 1) \
                        - np.bincount(spans.field("stop").to_numpy(), minlength=len(words) + 1)
                    stay = np.cumsum(change)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(stay).tolist()]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([ids, pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(kept, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept_text"])

    return doc_texts(docs).withColumn("text_key", text_key()).join(repeated_passages(docs, window), ["doc_id", "text_key"], "left") \
        .select("doc_id", "text", "passages") \
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
