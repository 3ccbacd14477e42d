"""Token ids on disk, transposed into planes that compress well.

A folder of token files is a Parquet table with a row for each chunk of
documents. A chunk holds their ids end to end in blocks of a fixed number of
ids. A block is transposed, so that the first bytes (or bits) of all its ids
lie together, then the second ones; each such plane is compressed with
zstandard on its own. High planes are nearly constant and cost almost nothing.
The chunk's other columns are its index: its documents, their lengths, the
compressed size of every plane, and its place in the whole corpus.

Files are written by Spark's own writer, so a lost executor's chunks are
written again, and any store that Spark reaches can hold them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tunesmith.llm.text import doc_texts
from tunesmith.llm.tokens import encoded_slices

#: Ids in a block; the last one of a chunk may have fewer.
BLOCK_IDS = 1 << 16

CHUNKS = ("part int, first long, n_ids long, doc_ids array<long>, lengths array<long>, bits boolean, "
          "plane_bytes array<int>, planes binary")


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The 4 byte planes, or 32 bit planes, of a block of ids, lowest byte (or its highest bit) first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return [plane.tobytes() for plane in np.packbits(np.unpackbits(rows, axis=1).T, axis=1)]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The ``n`` ids of a block."""
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1)
    else:
        rows = rows.T
    return np.ascontiguousarray(rows).view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, bits: bool = False) -> None:
    """Write the ids of all documents to a new ``folder``, in ascending order of ``doc_id``.

    Each document's ids are followed by ``end_id``; a null or empty text has no
    other. Rows without ``doc_id`` come first, rows that share one side by side.
    """

    def pack(batches):
        squeeze = zstandard.ZstdCompressor(level=3).compress
        part, first = TaskContext.get().partitionId(), 0
        for rows, ids, at in encoded_slices(batches, tokenizer_file):
            own = np.insert(ids, at[1:], end_id)
            blocks = [[squeeze(p) for p in to_planes(own[k:k + BLOCK_IDS], bits)]
                      for k in range(0, len(own), BLOCK_IDS)]
            planes = [p for block in blocks for p in block]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(own)], pa.int64()),
                 pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(at) + 1], pa.list_(pa.int64())), pa.array([bits]),
                 pa.array([[len(p) for p in planes]], pa.list_(pa.int32())), pa.array([b"".join(planes)], pa.binary())],
                [c.split()[0] for c in CHUNKS.split(", ")])
            first += len(own)

    doc_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(pack, CHUNKS).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers).
    """

    def unpack(batches):
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                stops = np.cumsum(row["plane_bytes"]).tolist()
                planes = [expand(row["planes"][a:b]) for a, b in zip([0, *stops], stops)]
                many = 32 if row["bits"] else 4
                ids = b"".join(from_planes(planes[k * many:(k + 1) * many], min(BLOCK_IDS, row["n_ids"] - k * BLOCK_IDS),
                                           row["bits"]).tobytes() for k in range(len(planes) // many))
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), pa.array(lengths),
                     pa.array([ids[4 * a:4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    chunks = spark.read.schema(CHUNKS).parquet(folder)
    # Where each part starts: one row for each task that wrote.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("part_first"))
    return chunks.join(F.broadcast(parts), "part").withColumn("first", F.col("part_first") + F.col("first")) \
        .select("first", "n_ids", "doc_ids", "lengths", "bits", "plane_bytes", "planes") \
        .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
