"""The report on fields and value types of raw log lines."""

from tunesmith.sources.json_fields import schema_drift


def test_schema_drift(spark):
    # Made-up lines: nested values, repeated keys, numbers as text, and lines that aren't one JSON object.
    lines = [
        ("a", 1, '{"ts": 1, "x": {"tags": [1, "b", [null]], "on": true}}'),
        ("a", 1, '{"ts": 1, "x": {"tags": [1, "b", [null]], "on": true}}'),
        ("b", 1, ' {"ts": "1", "page": null, "ts": 2.5e3} '),
        ("c", 1, '{"x": {}, "TS": [], "big": ' + "9" * 5000 + "}"),
        ("c", 2, '{"ts": 1'), ("c", 3, "[1]"), ("c", 4, ""), ("c", 5, '{"ts": NaN}'), ("c", 6, '{"ts": 1} {"ts": 1}'),
        ("c", 7, "[" * 100000), ("d", 1, '{"\\ud800": 1}'),
    ]
    found = schema_drift(spark.createDataFrame(lines, "log_file string, line_no long, line string"), ["$.ts", "$['page']"])
    rows = {(r.path, r.type): tuple(r)[2:] for r in found.collect() if r.path.isascii() and "?" not in r.path}
    assert rows == {
        ("$.ts", "number"): (2, True, "a", "b"), ("$.ts", "string"): (1, True, "b", "b"), ("$.ts", "missing"): (2, True, "c", "d"),
        ("$.page", "null"): (1, True, "b", "b"), ("$.page", "missing"): (3, True, "a", "d"),
        ("$.x", "object"): (2, False, "a", "c"), ("$.x.on", "boolean"): (1, False, "a", "a"),
        ("$.x.tags", "array"): (1, False, "a", "a"), ("$.x.tags[*]", "number"): (1, False, "a", "a"),
        ("$.x.tags[*]", "string"): (1, False, "a", "a"), ("$.x.tags[*]", "array"): (1, False, "a", "a"),
        ("$.x.tags[*][*]", "null"): (1, False, "a", "a"), ("$.TS", "array"): (1, False, "c", "c"), ("$.big", "number"): (1, False, "c", "c"),
    }


def test_schema_drift_of_no_lines(spark):
    assert schema_drift(spark.createDataFrame([], "log_file string, line_no long, line string"), ["$.ts"]).collect() == []
