"""Top-k selection with a total order, so repeated runs return the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered, no global sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``rank_col``.

    Spark plans a group limit before the shuffle, so each map task forwards at
    most ``k`` rows per group even when one group is huge.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def competition_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1, 2, 2, 4 ranking over an already small (top-k) result."""
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(*order)))
