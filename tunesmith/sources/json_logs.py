"""Staging load of raw JSON log lines through a JSON-paths list.

Each staging column at position ``p`` takes the value found at the JSON path
listed for ``p``. Every line is parsed once: when all paths are top-level
(``$.name``), one ``from_json`` call extracts every field as text; otherwise
each column uses ``get_json_object``. Typed conversion then decides whether
a line is accepted or rejected, and why. Accepted and rejected lines come
from the same parsed frame, so every input line lands in exactly one of them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesmith.functions.calendar import epoch_ms_to_timestamp
from tunesmith.functions.casts import lenient_double, lenient_int, lenient_long, utf8_longer_than
from tunesmith.schemas import LOG_EVENTS, STAGING_EVENTS, TableSpec
from tunesmith.sources.line_numbers import with_line_numbers

_TOP_LEVEL = re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$|^\$\['([^']+)'\]$")


def jsonpaths_list(paths: DataFrame) -> list[str]:
    """The JSON-paths table (position, path) as a list in position order.

    The table has one row per staging column (a fixed, small list), so it is
    collected to the driver to build the parsing expressions.
    """
    rows = paths.orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(len(rows))):
        raise ValueError(f"JSON-paths positions must be 0..n-1, got {positions}")
    return [r["path"] for r in rows]


def _top_level_key(path: str) -> str | None:
    m = _TOP_LEVEL.match(path.strip())
    if not m:
        return None
    return m.group(1) or m.group(2)


def parse_lines(lines: DataFrame, paths: list[str], spec: TableSpec = STAGING_EVENTS) -> DataFrame:
    """Extract every staging column as text and flag lines that are not one JSON object.

    Returns the input columns plus ``_ok`` (the line is a single JSON object)
    and one text column per staging column, named ``_t_<column>``.
    """
    columns = spec.columns
    if len(paths) != len(columns):
        raise ValueError(f"{len(paths)} JSON paths for {len(columns)} staging columns")
    line = F.col("line")
    keys = [_top_level_key(p) for p in paths]
    if all(k is not None for k in keys):
        df = lines.withColumn("_j", one_object(line, list(dict.fromkeys(keys))))
        texts = [F.col(f"_j.{k}").alias(f"_t_{c}") for k, c in zip(keys, columns)]
    else:
        df = lines.withColumn("_j", one_object(line, ["_"]))
        texts = [F.get_json_object(line, p).alias(f"_t_{c}") for p, c in zip(paths, columns)]
    return df.select(*lines.columns, F.col("_j").isNotNull().alias("_ok"), *texts)


def one_object(line: Column, keys: list[str]) -> Column:
    """A struct with the values of ``keys`` as text, or null if the line isn't exactly one JSON object.

    The line is read as the content of a JSON array, which shows a second value
    or anything else beside the object. Standard JSON only: no single quotes, no NaN.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    schema = T.ArrayType(T.StructType([T.StructField(k, T.StringType(), True) for k in keys]))
    found = F.from_json(F.concat(F.lit("["), line, F.lit("\n]")), schema, options)
    # A line that closes the array itself hides what follows; as the value of a field it doesn't parse.
    value = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("\n}")), "v string", options)
    # As a parameter of a function the parsed line is named twice without being parsed twice.
    one = F.filter(F.array(found), lambda objects: (F.size(objects) == 1) & (~line.contains("]") | value["v"].isNotNull()))
    return F.get(F.get(one, F.lit(0)), F.lit(0))


def _typed(text: Column, dtype: T.DataType, column: str) -> Column:
    if isinstance(dtype, T.IntegerType):
        if column == "user_id":
            text = F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)
        return lenient_int(text)
    if isinstance(dtype, T.DoubleType):
        return lenient_double(text)
    if isinstance(dtype, T.TimestampType):
        return epoch_ms_to_timestamp(lenient_long(text))
    return text


def typed_staging(parsed: DataFrame, spec: TableSpec = STAGING_EVENTS) -> DataFrame:
    """Convert the text columns and attach ``_reason``: null, 'parse', 'required' or 'width'."""
    typed = [_typed(F.col(f"_t_{f.name}"), f.dataType, f.name).alias(f.name) for f in spec.schema.fields]
    df = parsed.select(*[c for c in parsed.columns if not c.startswith("_t_")], *typed)
    missing = F.lit(False)
    for c in spec.not_null:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in spec.widths.items():
        too_long = too_long | utf8_longer_than(F.col(c), n)
    reason = F.when(~F.col("_ok"), F.lit("parse")) \
        .when(missing, F.lit("required")) \
        .when(too_long, F.lit("width"))
    return computed_once(df.withColumn("_reason", reason))


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, whose columns are not computed again for filters on them.

    Such filters would be pushed below the projection, and the parse repeated for every column they
    mention. They can't pass a generator, so one row is made of one here.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def stage_log_events(lines: DataFrame, paths: DataFrame, spec: TableSpec = STAGING_EVENTS) -> tuple[DataFrame, DataFrame]:
    """Load raw log lines into typed staging rows.

    ``lines`` has ``log_file``, ``line_no`` and ``line``. Returns
    ``(staged, rejected)``: staged rows carry the staging columns plus
    ``log_file`` and ``line_no``; rejected rows carry ``log_file``,
    ``line_no``, ``line`` and ``reason``. Repeated lines stay in both.
    """
    typed = typed_staging(parse_lines(lines, jsonpaths_list(paths), spec), spec)
    staged = typed.where(F.col("_reason").isNull()).select(*spec.columns, "log_file", "line_no")
    rejected = typed.where(F.col("_reason").isNotNull()) \
        .select("log_file", "line_no", "line", F.col("_reason").alias("reason"))
    return staged, rejected


def read_log_lines(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Raw log lines of every JSON file below ``folder`` as ``(log_file, line_no, line)``.

    Blank and malformed lines are kept, so the staging load can reject them
    with a reason. Lines end at line feeds only. ``log_file`` is the path below
    ``folder``, and ``line_no`` the line's place in its file, from 1.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern) \
        .option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
    return with_line_numbers(raw, folder, "log_file", "line_no")


def read_jsonpaths_file(spark: SparkSession, path: str) -> DataFrame:
    """The staging columns' JSON paths (``position``, ``path``) from a file ``{"jsonpaths": [...]}``."""
    found = spark.read.schema("jsonpaths array<string>").option("multiLine", "true").json(path)
    return found.select(F.posexplode("jsonpaths").alias("position", "path"))


def parse_log_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log lines as rows of the declared log schema, and the lines that aren't one JSON object.

    Keys are matched to columns by name. Values convert by the column's type
    whether they are sent as numbers or as text; one that doesn't is null.
    """
    fields = [f for f in LOG_EVENTS.fields if f.name not in ("log_file", "line_no")]
    parsed = computed_once(lines.withColumn("_e", one_object(F.col("line"), [f.name for f in fields])))
    events = parsed.where(F.col("_e").isNotNull()) \
        .select(*[F.col(f"_e.{f.name}").try_cast(f.dataType).alias(f.name) for f in fields], "log_file", "line_no")
    return events, parsed.where(F.col("_e").isNull()).select("log_file", "line_no", "line")


def read_log_events(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Parsed log rows of every JSON-lines file below ``folder``, with the declared log schema.

    ``log_file`` and ``line_no`` say where a row arrived. Lines that aren't one
    JSON object are left out; :func:`parse_log_events` returns them apart.
    """
    return parse_log_events(read_log_lines(spark, folder, pattern))[0]
