"""Which fields and value types raw JSON log lines hold.

No declared schema can list fields of any name and depth, so lines are read in
Python, in Arrow batches. A line is reduced to its *shape*, the set of its
paths with their types. A log has few shapes, so all else works on counts
of shapes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _Pairs(list):
    """The members of a JSON object, repeated keys included."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers stay text of one kind: only their being numbers matters, and no length is too much.
_DECODER = json.JSONDecoder(object_pairs_hook=_Pairs, parse_constant=_not_json, parse_int=lambda _: 0, parse_float=lambda _: 0)


def line_shape(line: str | None) -> str | None:
    """The sorted ``[path, type]`` pairs in a line as JSON text; null if the line isn't one JSON object."""
    try:
        root = _DECODER.decode((line or "").strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, _Pairs):
        return None
    found, open_values = set(), [("$", root)]
    while open_values:
        path, value = open_values.pop()
        inside = [(f"{path}.{k}", v) for k, v in value] if isinstance(value, _Pairs) \
            else [(f"{path}[*]", v) for v in value] if isinstance(value, list) else []
        open_values += inside
        found.update((p, _type(v)) for p, v in inside)
    return json.dumps(sorted(found))


def _type(value: object) -> str:
    if value is None:
        return "null"
    return {_Pairs: "object", list: "array", str: "string", bool: "boolean"}.get(type(value), "number")


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        shapes = pa.array([line_shape(x) for x in b.column("line").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([b.column("log_file"), b.column("line_no"), shapes], ["log_file", "line_no", "shape"])


def schema_drift(lines: DataFrame, expected_paths: Sequence[str]) -> DataFrame:
    """Lines per path and type, the files they are in, and whether the path is expected.

    A line without an expected path has the type ``missing`` there. Copies of
    a line count once; lines that aren't one JSON object, or are nested too deep
    to be read, don't count.
    """
    expected = F.array(*[F.lit(re.sub(r"\['([^']+)'\]", r".\1", p.strip())) for p in expected_paths]).cast("array<string>")
    shapes = lines.select("log_file", "line_no", "line") \
        .mapInArrow(_shapes, "log_file string, line_no long, shape string").where("shape IS NOT NULL").distinct()
    per_file = shapes.groupBy("log_file", "shape").agg(F.count(F.lit(1)).alias("n"))
    fields = F.from_json("shape", "array<array<string>>")
    absent = F.array_except(expected, F.transform(fields, lambda f: f[0]))
    entries = F.concat(fields, F.transform(absent, lambda p: F.array(p, F.lit("missing"))))
    return per_file.select("log_file", "n", F.explode(entries).alias("f")) \
        .groupBy(F.col("f")[0].alias("path"), F.col("f")[1].alias("type")) \
        .agg(F.sum("n").alias("lines"), F.min("log_file").alias("first_file"), F.max("log_file").alias("last_file")) \
        .select("path", "type", "lines", F.array_contains(expected, F.col("path")).alias("expected"), "first_file", "last_file")
