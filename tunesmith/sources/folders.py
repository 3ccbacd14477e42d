"""Tables that have very many small folders: reading them, counting their rows, and writing them to a local or mounted disk.

Where Hadoop's native library is missing, Spark's writer starts several processes for every new folder
and file on such a disk, to set their permissions. With a folder for each artist that takes
nearly all the time, so here the tasks write the files themselves.
"""

from __future__ import annotations

import errno
import os
import re
import shutil
import uuid
from collections.abc import Sequence
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that are written as %XX in the name of a partition's folder.
_ESCAPED = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def disk_folder(path: str) -> str | None:
    """The folder on disk that a ``file:`` address stands for; None for other addresses."""
    found = re.match(r"file:(?://)?(/(?!/).*)", path.rstrip("/"))
    return found and found[1]


def partition_folder(keys: Sequence[str], values: Sequence[str | None]) -> str:
    """Where the rows with these values lie in a partitioned table; null and empty texts share a folder."""
    name = lambda v: _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__"
    return "/".join(f"{name(k)}={name(v)}" for k, v in zip(keys, values))


def add_to_folders(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Add rows to the partitioned Parquet table in ``folder``, with a file for each task and partition.

    Every attempt of a task writes to a hidden folder of its own. Once all tasks are done, the files
    of those that succeeded are moved into the table, so a failed or repeated task leaves no rows there.
    """
    keys, staged = list(partition_by), f"{folder}/_staged-{uuid.uuid4().hex}"
    texts = [f"_folder_{i}" for i in range(len(keys))]
    rows = df.sortWithinPartitions(*keys).select(
        *[F.col(k).cast("string").alias(t) for k, t in zip(keys, texts)], *[c for c in df.columns if c not in keys])

    def write(batches):
        attempt = uuid.uuid4().hex
        place, writer = None, None
        for batch in batches:
            content, start = batch.select(batch.schema.names[len(keys):]), 0
            for values, same in groupby(zip(*(batch.column(t).to_pylist() for t in texts))):
                size = sum(1 for _ in same)
                own = partition_folder(keys, values)
                if own != place:
                    if writer:
                        writer.close()
                    os.makedirs(f"{staged}/{attempt}/{own}", exist_ok=True)
                    place, writer = own, pq.ParquetWriter(
                        f"{staged}/{attempt}/{own}/part-{uuid.uuid4().hex}.snappy.parquet", content.schema)
                writer.write_batch(content.slice(start, size))
                start += size
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"attempt": [attempt]})

    def move(batches):
        for batch in batches:
            for attempt in batch.column("attempt").to_pylist():
                _move_content(f"{staged}/{attempt}", folder)
            yield batch

    os.makedirs(staged)
    try:
        done = rows.mapInArrow(write, "attempt string").collect()  # one row a task
        df.sparkSession.createDataFrame(done, "attempt string").mapInArrow(move, "attempt string").collect()
    finally:
        shutil.rmtree(staged)
    open(f"{folder}/_SUCCESS", "w").close()


def _move_content(source: str, target: str) -> None:
    """Move what ``source`` holds into ``target``, where others may be moving theirs; can be repeated after a stop."""
    with os.scandir(source) as entries:
        for entry in entries:
            there = f"{target}/{entry.name}"
            try:
                os.rename(entry.path, there)
            except OSError as e:
                if e.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                    raise
                _move_content(entry.path, there)  # a folder that is there already


def read_folders(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """Read a partitioned Parquet table, taking the partition columns from the addresses of its files.

    Spark's own search for partitions takes time with the square of their number. As there, filters on these
    columns decide which files are opened.
    """
    steps = F.split(F.col("_metadata.file_path"), "/")
    decoded = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    def value(key: str) -> Column:
        step = F.element_at(steps, list(partition_by).index(key) - len(partition_by) - 1)
        # Escaped once as the name of a folder, and again as part of an address.
        text = decoded(decoded(F.substring_index(step, "=", -1)))
        return F.nullif(text, F.lit("__HIVE_DEFAULT_PARTITION__")).cast(schema[key].dataType).alias(key)

    stored = T.StructType([f for f in schema.fields if f.name not in partition_by])
    rows = spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(path)
    return rows.select(*[value(c) if c in partition_by else F.col(c) for c in schema.names])


def count_in_folders(spark: SparkSession, folder: str, partition_by: Sequence[str]) -> DataFrame:
    """``rows`` of the partitioned Parquet table in ``folder``, in several parts to be summed.

    Every file states its number of rows at its end, so no rows are read. Tasks find the folders level by level and
    share them out, so that neither one task nor the driver looks at all of them.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def inner_folders(batches):
        for batch in batches:
            for outer in batch.column("folder").to_pylist():
                with os.scandir(outer) as entries:
                    for some in batched((e.path for e in entries if "=" in e.name), 10_000):
                        yield pa.RecordBatch.from_pydict({"folder": some})

    def count(batches):
        for batch in batches:
            rows = 0
            for place in batch.column("folder").to_pylist():
                with os.scandir(place) as files:
                    rows += sum(pq.read_metadata(f.path).num_rows for f in files if not f.name.startswith(("_", ".")))
            yield pa.RecordBatch.from_pydict({"rows": [rows]})

    found = spark.createDataFrame([(folder,)], "folder string")
    for _ in partition_by:
        found = found.mapInArrow(inner_folders, "folder string").repartition(tasks)
    return found.mapInArrow(count, "rows long")
