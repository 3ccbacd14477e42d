"""Row ids without funnelling a table through one partition.

``dense_ids`` numbers rows 0, 1, 2, ... in a total order. A global
``row_number()`` would move every row into one task; instead rows are
counted per *bucket* (a coarse, order-preserving prefix of the sort key such
as the minute of a timestamp), a running sum over that small bucket table gives
each bucket's first id, and ``row_number()`` runs inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunesmith.session import cut_lineage


def dense_ids(df: DataFrame, order: Sequence[Column], bucket: Column, id_col: str,
              start: int | Column = 0) -> DataFrame:
    """Add ``id_col`` numbering rows from ``start`` without gaps in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (nulls first), for
    example the minute of the leading timestamp column. The bucket table has
    one row per distinct bucket, so its size is bounded by the time span, not
    by the number of rows; AQE broadcasts it when the runtime size is small.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.col("_bucket").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_bucket").alias("_ob"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = b.join(offsets, b["_bucket"].eqNullSafe(offsets["_ob"]), "inner")
    within = Window.partitionBy("_bucket").orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = joined.withColumn(
        id_col,
        (start_col + F.col("_offset") + F.row_number().over(within) - 1).cast("long"),
    )
    return numbered.drop("_bucket", "_ob", "_offset")


def unique_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Unique (not dense) 64-bit ids from ``start``, computed inside each task without a shuffle."""
    return df.withColumn(id_col, F.monotonically_increasing_id() + F.lit(start))


def dense_ids_in_place(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Number rows from ``start`` without gaps, in no order of their own, without moving them.

    The rows are stored first, so that they stay in their partitions while
    those are counted. The table of counts has one row for each partition.
    """
    row_bits = 33  # of a monotonically increasing id; the bits above are the partition's
    placed = cut_lineage(df).withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", row_bits))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")) \
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_row").bitwiseAND(F.lit((1 << row_bits) - 1))
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, (F.lit(start) + F.col("_offset") + within).alias(id_col))
