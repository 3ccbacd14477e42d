"""What a folder of stored tables holds, kept beside them.

A session's catalog may forget its tables when the session ends; their files
stay. Each change to a table adds an entry below ``table_definitions``, and the
last entry of a table says how to read it: its number of buckets, or the files
that make up its current version and how far a stream has been merged into it. A change is visible once its entry is, so a
run that stops earlier changes nothing for readers. One run at a time may
change the tables of a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

SCHEMA = "table string, sequence long, dropped boolean, buckets int, declaration string, files array<string>, position long"


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The JSON rows of a folder, or None if there is no such folder."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current(spark: SparkSession, root: str, table: str | None = None) -> dict[str, Row]:
    """The last entry of every table below ``root``, or of one, dropped tables included."""
    entries = read_stored(spark, f"{root.rstrip('/')}/table_definitions", SCHEMA)
    if entries is None:
        return {}
    if table:
        entries = entries.where(F.col("table") == table)
    last = entries.groupBy("table").agg(F.max_by(F.struct(*entries.columns), "sequence").alias("last"))
    return {r["table"]: r["last"] for r in last.collect()}


def record(spark: SparkSession, root: str, entries: dict[str, dict]) -> None:
    """Add an entry for each named table; values that aren't given are null, and ``dropped`` is false."""
    before = current(spark, root)
    number = max((r["sequence"] for r in before.values()), default=0) + 1
    rows = [(table, number, e.get("dropped", False), e.get("buckets"), e.get("declaration"), e.get("files"),
             e.get("position"))
            for table, e in entries.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/table_definitions")
