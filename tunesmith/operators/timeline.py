"""Per-key timelines that stay distributed when one key is huge.

Sessionizing or finding level runs needs, for every event, the previous event
of the same listener. A window partitioned by listener alone would put a
listener holding a tenth of the log into one task. Here each listener's
timeline is cut into time buckets (an hour by default): windows run inside
(listener, bucket), and the step across a bucket boundary comes from a small
per-(listener, bucket) summary, whose windows hold at most one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def time_bucket(ts_ms: Column, bucket_ms: int = HOUR_MS) -> Column:
    return F.floor(ts_ms / bucket_ms)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: the values of the previous row in the key's timeline.

    ``order`` must be a total order within a key (equal rows aside) and
    ``bucket`` non-decreasing along it. The first row of a key gets nulls and
    ``<prefix>exists`` false.
    """
    keys, order, values = list(keys), list(order), list(values)
    b = df.withColumn("_b", bucket)
    within = Window.partitionBy(*keys, "_b").orderBy(*order)
    packed = F.struct(*[F.col(c) for c in order + values])
    b = b.withColumn("_lag", F.lag(packed).over(within))

    summary = b.groupBy(*keys, "_b").agg(F.max(packed).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(*keys, "_b", F.lag("_last").over(across).alias("_carry"))

    joined = b.join(summary, [*keys, "_b"], "inner")
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    out = joined.withColumn("_prev", prev)
    out = out.withColumn(f"{prefix}exists", F.col("_prev").isNotNull())
    for c in order + values:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_prev.{c}"))
    return out.drop("_b", "_lag", "_carry", "_prev")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], flag: str,
                  bucket: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: how many rows with ``flag`` true come at or before each row in its key.

    Counts are summed inside (key, bucket) windows and offset by a running sum
    over the per-bucket totals, so no window holds a whole key.
    """
    keys, order = list(keys), list(order)
    b = df.withColumn("_b", bucket).withColumn("_f", F.col(flag).cast("long"))
    within = Window.partitionBy(*keys, "_b").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_in", F.sum("_f").over(within))
    totals = b.groupBy(*keys, "_b").agg(F.sum("_f").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_b", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    out = b.join(totals, [*keys, "_b"], "inner")
    return out.withColumn(out_col, F.col("_off") + F.col("_in")).drop("_b", "_f", "_in", "_off")
