"""Frequent-item estimates from bounded-size summaries.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``capacity``
counters per task: some Arrow batches at a time are counted, merged into the
task's summary and shrunk back to ``capacity`` by subtracting the
(capacity+1)-th largest counter. Summaries from all tasks are then summed by
a Spark aggregation. Each estimate undercounts the true frequency by at most
N / (capacity + 1), N being the number of items, so memory per task is fixed
however many distinct items the data holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows that a task counts at once before it merges them into its summary.
ROWS_PER_MERGE = 200_000


def heavy_hitters(df: DataFrame, item_cols: Sequence[str], capacity: int = 10_000) -> DataFrame:
    """Estimated counts of the frequent combinations of ``item_cols``.

    Returns ``item_cols`` plus ``count_est`` (double) for every item that
    survives in some summary; items missing have a true count of at most
    N / (capacity + 1).
    """
    cols = list(item_cols)
    fields = [df.schema[c] for c in cols]
    out_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields]
                              + [T.StructField("count_est", T.DoubleType(), False)])

    # Defined inside so that Python workers receive it whole, without importing this package.
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        import pyarrow.compute as pc

        def merged(summary: pa.Table | None, waiting: list[pa.RecordBatch]) -> pa.Table:
            counts = pa.Table.from_batches(waiting).group_by(cols).aggregate([([], "count_all")]).select([*cols, "count_all"])
            counts = counts.set_column(len(cols), "count_est", counts["count_all"].cast("float64"))
            if summary is not None:
                counts = pa.concat_tables([summary, counts]).group_by(cols).aggregate([("count_est", "sum")]) \
                    .select([*cols, "count_est_sum"]).rename_columns([*cols, "count_est"])
            if len(counts) <= capacity:
                return counts
            order = pc.select_k_unstable(counts, capacity + 1, [("count_est", "descending")])
            kept = pc.subtract(counts["count_est"], counts["count_est"][order[-1].as_py()])
            return counts.set_column(len(cols), "count_est", kept).filter(pc.greater(kept, 0.0))

        summary, waiting, rows = None, [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= ROWS_PER_MERGE:
                summary, waiting, rows = merged(summary, waiting), [], 0
        if rows:
            summary = merged(summary, waiting)
        if summary is not None:
            yield from summary.combine_chunks().to_batches()

    partial = df.select(*cols).mapInArrow(summarise, out_schema)
    return partial.groupBy(*cols).agg(F.sum("count_est").alias("count_est"))
