"""Declared constraints, checked as Spark jobs that return their violations.

Parquet tables accept anything, so the warehouse's NOT NULL, VARCHAR(n),
PRIMARY KEY and REFERENCES declarations are re-stated here as reports. Each
report is one aggregation pass (nulls and widths) or one aggregation / anti
join (keys), never a row-by-row loop.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesmith.functions.casts import utf8_longer_than

KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


#: From a table and a condition for each of its columns to one row, how many rows meet each.
Counter = Callable[[DataFrame, Mapping[str, Column]], DataFrame]


def count_rows(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One row: for each name how many rows of ``df`` meet its condition."""
    return df.agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()])


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str], count: Counter = count_rows) -> DataFrame:
    """One row per column: how many rows hold null there (zero included)."""
    counts = count(df, {c: F.col(c).isNull() for c in columns})
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns]
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.null_rows")


def width_counts(df: DataFrame, table_name: str, widths: Mapping[str, int], count: Counter = count_rows) -> DataFrame:
    """One row per declared width: rows longer than it in UTF-8 bytes (zero included)."""
    counts = count(df, {c: utf8_longer_than(F.col(c), n) for c, n in widths.items()})
    pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(n).cast("int").alias("max_bytes"),
                      F.col(c).alias("over_rows")) for c, n in widths.items()]
    return counts.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.max_bytes", "r.over_rows")


def key_text(c: Column, dtype: T.DataType, session_time_zone: str) -> Column:
    """A key value as text: integers in decimal, timestamps as UTC 'yyyy-MM-dd HH:mm:ss.SSS'."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, session_time_zone), KEY_TIME_FORMAT)
    return c.cast("string")


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row, with how many rows hold each."""
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    dtype = df.schema[key].dataType
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return counted.select(F.lit(table_name).alias("table_name"),
                          key_text(F.col(key), dtype, tz).alias("key_value"), "rows")


def missing_references(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Non-null fact values of ``column`` absent from ``dim``, with the fact rows holding each.

    The fact is counted per value first, so the anti join sees one row per
    distinct value however skewed the fact is.
    """
    tz = fact.sparkSession.conf.get("spark.sql.session.timeZone")
    dtype = fact.schema[column].dataType
    per_value = fact.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("rows"))
    keys = dim.select(F.col(dim_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    missing = per_value.join(keys, per_value[column] == keys["_ref"], "left_anti")
    return missing.select(F.lit(column).alias("column_name"),
                          key_text(F.col(column), dtype, tz).alias("missing_value"), "rows")
