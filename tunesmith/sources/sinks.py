"""Writing tables: Parquet folders, catalog tables and their physical layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesmith.operators.ids import unique_ids
from tunesmith.sources.folders import add_to_folders, disk_folder


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                  spread: str = "rows", id_col: str | None = None, first_id: int = 0) -> None:
    """Write ``df`` as Parquet, replacing what ``path`` held when ``mode`` is overwrite.

    For partitioned output, ``spread`` says what to balance across tasks:

    * ``"rows"`` (few, large folders such as year/month): rows are rebalanced
      on the partition columns and AQE splits a folder too large for one task,
      so no task holds a whole month;
    * ``"ranges"`` (few folders of many short rows): a folder is cut into ranges of its first other
      column. Short rows take far more memory in a task than in a shuffle, whose bytes decide
      when AQE splits a folder, so here it is shared out before it is that large;
    * ``"folders"`` (many small folders such as one per artist): rows are
      hash-partitioned on the partition columns into a fixed number of tasks,
      so every folder is written by one task and the folders are shared out
      instead of being coalesced into a single task. Below a ``file:`` address the
      tasks write the files themselves (:mod:`tunesmith.sources.folders`);
    * ``"tasks"`` (copies that are read once and written again): every task writes
      the rows it has, without a shuffle, into a file for each folder they belong to.

    ``id_col`` adds a column of unique ids from ``first_id``. They are given after the shuffle, in
    the task that writes the row, so tasks that run again can't repeat one.
    """
    out = df
    if partition_by and spread == "folders":
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartition(n, *partition_by)
    elif partition_by and spread == "rows":
        out = df.hint("rebalance", *partition_by)
    elif partition_by and spread == "ranges":
        out = df.repartitionByRange(*partition_by, next(c for c in df.columns if c not in partition_by))
    if id_col:
        out = unique_ids(out, id_col, first_id)
    folder = disk_folder(path) if partition_by and spread == "folders" else None
    # Without rows, Spark's writer only removes what is to be replaced.
    writer = (out.limit(0) if folder else out).write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if folder:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(path)
    if folder:
        add_to_folders(out, folder, partition_by)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog namespace (database) if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def drop_tables(spark: SparkSession, namespace: str, names: Sequence[str]) -> None:
    """Drop the named tables of a namespace if present."""
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{n}`")


def save_table(df: DataFrame, namespace: str, name: str, location: str,
               dist_key: str | None = None, sort_key: Sequence[str] | str | None = None,
               buckets: int | None = None, mode: str = "overwrite") -> None:
    """Save ``df`` as a Parquet catalog table stored at ``location``.

    With a distribution key the table is bucketed on it and sorted within
    buckets, so later joins and aggregations on that key need no shuffle. A
    bucket that a hot or null key makes large is written by several tasks.
    With only a sort key rows are range-partitioned and sorted, so Parquet
    min/max statistics let filters on the key skip most files.
    """
    sort_cols = [sort_key] if isinstance(sort_key, str) else list(sort_key or [])
    writer_df = df
    if dist_key:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # The shuffle uses the same hash as bucketing, so a bucket's rows arrive together;
        # adaptive execution splits those too large for one task and merges small ones.
        writer = writer_df.hint("rebalance", n, dist_key).write.mode(mode).format("parquet") \
            .option("path", location).bucketBy(n, dist_key)
        if sort_cols:
            writer = writer.sortBy(*sort_cols)
        writer.saveAsTable(f"`{namespace}`.`{name}`")
        return
    if sort_cols:
        writer_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    writer_df.write.mode(mode).format("parquet").option("path", location) \
        .saveAsTable(f"`{namespace}`.`{name}`")


def attach_table(spark: SparkSession, namespace: str, name: str, location: str, schema: T.StructType | None = None,
                 dist_key: str | None = None, sort_key: Sequence[str] | str | None = None, buckets: int | None = None) -> None:
    """Make a table that :func:`save_table` stored at ``location`` known to the catalog, with the same layout."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) if schema else ""
    sort_cols = [sort_key] if isinstance(sort_key, str) else list(sort_key or [])
    layout = ""
    if dist_key:
        layout = f" CLUSTERED BY (`{dist_key}`)" + (f" SORTED BY ({', '.join(f'`{c}`' for c in sort_cols)})" if sort_cols else "") \
            + f" INTO {buckets} BUCKETS"
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}`{f' ({columns})' if columns else ''} USING parquet{layout} LOCATION '{location}'")


def append_table(df: DataFrame, namespace: str, name: str, dist_key: str | None = None) -> None:
    """Append rows to an existing catalog table, matching columns by name.

    ``dist_key`` is that of the table: a bucket's rows are brought together, so
    that a small batch adds a file to a bucket at most.
    """
    target = df.sparkSession.table(f"`{namespace}`.`{name}`")
    rows = df.select(*[F.col(c) for c in target.columns])
    (rows.hint("rebalance", dist_key) if dist_key else rows).write.insertInto(f"`{namespace}`.`{name}`")


def range_layout(df: DataFrame, partition_key: Sequence[str], clustering_key: Sequence[str]) -> DataFrame:
    """Place rows of one partition key together and order them by clustering key.

    Written to Parquet, an equality lookup on the whole partition key reads
    only the row groups whose min/max range holds it, and finds the rows
    already in clustering order.
    """
    p, c = list(partition_key), list(clustering_key)
    return df.repartitionByRange(*p).sortWithinPartitions(*p, *c)
