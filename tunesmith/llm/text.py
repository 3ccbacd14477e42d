"""Texts as flat byte buffers, cut into words and hashed with whole-array operations.

Arrow hands a Python task its texts as one UTF-8 buffer and the offsets of
the rows. The functions here work on that buffer directly, so their cost is a
few array passes per byte and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are handled in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20


def doc_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, a null text as the empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def text_key(text: Column | None = None) -> Column:
    """64 bits that stand for a row's text, to join on what was found out about the text alone.

    Unlike ``doc_id`` it is never null. Among n different texts, two share a key with a chance of
    about n^2 / 2^65, so results that must be exact join on ``doc_id`` or the text's hash as well.
    """
    return F.xxhash64(F.coalesce((F.col("text") if text is None else text).cast("string"), F.lit("")))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes that are not ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))

#: Every byte as itself, but A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_slices(batches: Iterator[pa.RecordBatch],
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the bytes of their ``text`` column and the rows' offsets in them."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column("text"), "")
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def listed_slices(texts: list[str], max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a list of texts: the number of the first one, their bytes and the offsets in them."""
    for batch, data, offsets in text_slices(iter([pa.RecordBatch.from_arrays(
            [pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())], ["row", "text"])]), max_bytes):
        yield batch.column("row")[0].as_py(), data, offsets


def find_words(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each row the number of its first word (one more at the end).

    A word is a longest run of bytes for which ``inside`` is true, within one row.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    mark = inside[data]
    begins, stops = mark.copy(), mark.copy()
    begins[1:] &= ~mark[:-1]
    stops[:-1] &= ~mark[1:]
    row_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[row_starts] = mark[row_starts]
    row_ends = offsets[1:][offsets[1:] > 0] - 1
    stops[row_ends] = mark[row_ends]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A fixed 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``BASE`` and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans of ``values`` (64-bit each); equal spans have equal hashes anywhere."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words at ``starts`` to ``ends`` of a byte buffer."""
    return span_hashes(BYTE_VALUES[data], starts, ends)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``starts[0], starts[0] + 1, ...``, ``counts[k]`` of them for each start."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)
