"""Best-fit packing of documents into token sequences, planned on the histogram of lengths.

A best-fit plan depends on how many pieces there are of each length, not on
which documents they come from. The histogram has at most one row for each
length up to the capacity, so the plan is made on the driver in bounded memory
at any corpus size. Each piece then takes the slot that the plan has for its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.numbering import number_rows
from tunesmith.llm.text import doc_texts
from tunesmith.llm.tokens import encoded_slices
from tunesmith.session import new_run_folder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, last_rank long, each long, first_sequence long, first_offset long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of every document: its ids and ``end_id``, cut only if longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the
    piece), ``length`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers). A null or empty text is the single ``end_id``.
    """

    def cut(batches):
        for rows, ids, at in encoded_slices(batches, tokenizer_file):
            found = []
            for doc, (a, b) in zip(rows.column("doc_id").to_pylist(), zip(at[:-1].tolist(), at[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                found += [(doc, k, s, len(part := own[s:s + capacity]), zlib.crc32(part))
                          for k, s in enumerate(range(0, len(own), capacity))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return doc_texts(docs).mapInArrow(cut, PIECES)


class Stretch(NamedTuple):
    """Pieces ``first_rank`` to before ``last_rank`` of a length, ``each`` to a sequence, side by side."""

    length: int
    first_rank: int
    last_rank: int
    each: int
    first_sequence: int
    first_offset: int


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[Stretch]:
    """Best fit, longest pieces first, for ``counts`` pieces of each length.

    A piece goes to the sequence with the least free space that still holds it,
    or opens a new one. Sequences with equal free space are handled together:
    each takes as many pieces of the length as it has room for, which is what
    placing them one by one does. A step uses up a run of such sequences or ends
    a length, so their number depends on the lengths, not on the pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free space: runs of sequences (first, how many)
    spaces: list[int] = []  # its keys, in order
    plan: list[Stretch] = []
    opened = 0

    def release(space: int, first: int, many: int) -> None:
        if space and many:
            if space not in free:
                free[space] = []
                insort(spaces, space)
            free[space].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            k = bisect_left(spaces, length)
            if k < len(spaces):
                space = spaces[k]
                first, many = free[space].pop()
                if not free[space]:
                    del free[space], spaces[k]
            else:
                space, first = capacity, opened
                many = -(-(total - rank) // (capacity // length))
                opened += many
            each = space // length
            full = min(many, (total - rank) // each)
            if full:
                plan.append(Stretch(length, rank, rank + full * each, each, first, capacity - space))
                release(space - each * length, first, full)
                rank += full * each
            if full < many and rank < total:  # the last ones don't fill a sequence
                plan.append(Stretch(length, rank, total, each, first + full, capacity - space))
                release(space - (total - rank) * length, first + full, 1)
                rank, full = total, full + 1
            release(space, first + full, many - full)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each gets.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to
    ``capacity``, and is read more than once, so it should be a stored table.
    Sequences are filled from offset 0 without gaps. No pieces, no sequences.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN)
    ranked = number_rows(pieces, "length", ["doc_id", "piece", "ids_crc32"], sum(counts.values()), "rank")
    nth = F.col("rank") - F.col("first_rank")
    # The plan has a bounded number of rows, whatever the number of pieces.
    return ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                       & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank"))) \
        .select(*(ranked[c] for c in pieces.columns),
                (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                (F.col("first_offset") + nth % F.col("each") * ranked["length"]).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """All of ``docs`` packed into sequences of at most ``capacity`` tokens.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``.
    Rows that repeat are packed each; an empty table gives an empty result.
    """
    folder = new_run_folder(docs.sparkSession, "token-pieces")
    token_pieces(docs, tokenizer_file, capacity, end_id).write.parquet(folder)
    return pack_pieces(docs.sparkSession.read.schema(PIECES).parquet(folder), capacity)
