"""A filter of bounded size that tells which hashes can't be in a large set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A filter has 16 bits for each hash, rounded up, but at most 128 MB. Beyond
#: 64 million hashes it lets more strangers pass; it never refuses a member.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30
SEGMENTS = 64


class HashFilter:
    """Bits in 64 segments; a hash's first 6 bits name its segment, others two bits in it."""

    def __init__(self, segments: np.ndarray):
        self.bits = segments  # bytes, a row for each segment

    @staticmethod
    def places(hashes: np.ndarray, segment_bits: int) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(segment_bits - 1)
        return hashes & mask, (hashes >> np.uint64(29)) & mask

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """False for hashes that aren't in the set; true for members and a few others."""
        width = self.bits.shape[1]
        base = (hashes >> np.uint64(58)) * np.uint64(width)
        flat, found = self.bits.reshape(-1), np.ones(len(hashes), bool)
        for place in self.places(hashes, width * 8):
            found &= (flat[base + (place >> np.uint64(3))] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def build_filter(hashes: DataFrame, column: str = "hash") -> HashFilter:
    """The filter of a column of 64-bit hashes, which is read twice.

    Each segment is filled in the task that gets its hashes; the driver
    receives the finished segments, which have a bounded size.
    """
    bits = LEAST_BITS
    wanted = 16 * hashes.count()
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    width = bits // SEGMENTS

    def fill(batches):
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            segment = found >> np.uint64(58)
            for k in np.unique(segment).tolist():
                own = segments.setdefault(k, np.zeros(width, bool))
                for place in HashFilter.places(found[segment == k], width):
                    own[place] = True
        for k, own in segments.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([np.packbits(own, bitorder="little").tobytes()], pa.binary())],
                ["segment", "bits"])

    table = np.zeros((SEGMENTS, width // 8), np.uint8)
    dealt = hashes.select(F.col(column).alias("hash")) \
        .repartition(SEGMENTS, F.shiftrightunsigned("hash", 58))
    for row in dealt.mapInArrow(fill, "segment int, bits binary").collect():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return HashFilter(table)
