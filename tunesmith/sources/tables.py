"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunesmith.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The schema is declared, not inferred, so the scan prunes to the columns a
    job uses and pushes its filters into the Parquet reader.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "log_events")


def csv_event_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "csv_event_rows")


def log_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "log_json_lines")


def song_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "song_catalog")


def log_jsonpaths(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "log_jsonpaths")
