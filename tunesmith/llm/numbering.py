"""Numbers for the rows of large groups, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Rows of one group are numbered in parts of about so many.
PART_ROWS = 50_000


def number_rows(df: DataFrame, group: str, order: list[str], rows: int, name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, ... within each value of ``group``, which is never null.

    Rows are dealt into parts by the hash of ``order``, the parts' counts give
    each part its first number, and rows are numbered by ``order`` within their
    part. ``rows`` is the size of ``df``. Rows equal in ``order`` may swap
    numbers, so ``order`` should tell rows apart as far as they differ.
    """
    parts = max(1, rows // PART_ROWS)
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    firsts = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_first", F.sum("_n").over(W.partitionBy(group).orderBy("_part")) - F.col("_n")).drop("_n")
    within = F.row_number().over(W.partitionBy(group, "_part").orderBy(*order)) - 1
    return dealt.join(firsts, [group, "_part"]) \
        .withColumn(name, (F.col("_first") + within).cast("long")).drop("_part", "_first")
