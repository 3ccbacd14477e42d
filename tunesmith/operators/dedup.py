"""Choosing one row per key, as aggregations rather than windows.

Each operator is an aggregate over a struct, so Spark combines map-side
before the shuffle: a key that holds a third of all rows costs one partial
row per map task instead of one giant sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols: Sequence[str]) -> list[str]:
    return list(cols)


def smallest_record(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the record whose ``order`` columns are smallest.

    Columns compare in the given order, text by bytes, nulls last; remaining
    ties break on the payload columns, so the choice is deterministic and
    columns never mix records.
    """
    keys, order = _names(keys), _names(order)
    payload = [c for c in (payload if payload is not None else df.columns)
               if c not in keys and c not in order]
    parts: list[Column] = []
    for i, c in enumerate(order + payload):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    best = F.min(F.struct(*parts)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.v{i}").alias(c)
                              for i, c in enumerate(order + payload)])


def last_write_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str]) -> DataFrame:
    """One row per key holding the values of its last row in ``order``.

    ``order`` must be non-null and unique per key except for exact copies
    (input file and line, for example), so the survivor is well defined. The
    order columns are returned too, so a later load can be merged the same way.
    """
    keys, order, values = _names(keys), _names(order), _names(values)
    last = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_last")
    out = df.groupBy(*keys).agg(last)
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in order + values])
