"""Daily event CSV files: typed scan, play extract and the quoted extract file.

The event CSVs arrive one file a day with a header line, blank fields for
missing values, timestamps in spreadsheet notation and free text holding
commas, doubled quotes and leading spaces. Rows are handled as
``(file_name, line_no, <17 text fields>)``; ``file_name`` then ``line_no`` is
the input order that later upserts follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunesmith.functions.casts import blank_to_null, strict_decimal_long, strict_double, strict_int
from tunesmith.schemas import CSV_EVENT_FIELDS, PLAY_EXTRACT, PLAY_EXTRACT_FIELDS
from tunesmith.sources.line_numbers import with_line_numbers

# Options that read and write CSV text unchanged: RFC-4180 quoting with a
# doubled quote inside a field, no trimming, and "" kept as the empty string.
QUOTED_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def read_event_csv_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Scan every event CSV below ``folder`` into ``(file_name, line_no, fields...)`` text rows.

    Files in all subfolders are read (``recursiveFileLookup``); headers are
    kept as line 1 of their file so that :func:`csv_event_scan` treats every
    source alike. ``file_name`` is the path below ``folder``, and ``line_no`` the
    row's place in its file. A quoted field may hold line breaks, so one task
    reads a file.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_EVENT_FIELDS])
    opts = dict(QUOTED_CSV_OPTIONS, header="false")
    raw = spark.read.options(**opts).option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", pattern).schema(schema).csv(folder)
    rows = with_line_numbers(raw, folder, "file_name", "line_no")
    return rows.select("file_name", "line_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_EVENT_FIELDS])


def data_lines(rows: DataFrame) -> DataFrame:
    """Rows below each file's header line."""
    return rows.where(F.col("line_no") > 1)


def csv_event_scan(rows: DataFrame) -> DataFrame:
    """Type every CSV field; header lines are dropped and repeated rows stay.

    Empty text becomes null and other text is kept exactly. ``ts`` and
    ``registration`` convert from decimal text, scientific notation included,
    to their exact long value. Text that does not convert fails the job.
    """
    d = data_lines(rows)
    ints = {"itemInSession", "sessionId", "status", "userId"}
    longs = {"registration", "ts"}
    cols = []
    for c in CSV_EVENT_FIELDS:
        src = F.col(c)
        if c in ints:
            cols.append(strict_int(src).alias(c))
        elif c in longs:
            cols.append(strict_decimal_long(src).alias(c))
        elif c == "length":
            cols.append(strict_double(src).alias(c))
        else:
            cols.append(blank_to_null(src).alias(c))
    return d.select("file_name", "line_no", *cols)


def play_extract(rows: DataFrame) -> DataFrame:
    """Data lines whose artist is not the empty string, as the eleven text columns.

    Text is unchanged (a leading space makes an artist non-empty);
    ``file_name`` and ``line_no`` ride along to keep input order.
    """
    d = data_lines(rows).where(F.col("artist") != F.lit(""))
    return d.select(*PLAY_EXTRACT_FIELDS, "file_name", "line_no")


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write text columns as CSV with a header and every field in double quotes.

    A quote inside a field is doubled and empty text is written as ``""``.
    Each task writes its own part file; readers take the folder.
    """
    df.write.mode(mode).options(**QUOTED_CSV_OPTIONS).option("quoteAll", "true") \
        .option("emptyValue", '""').csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType = PLAY_EXTRACT) -> DataFrame:
    """Read a folder written by :func:`write_quoted_csv` back to the same text.

    CSV has no null: an empty field, quoted or not, reads back as empty text.
    """
    raw = spark.read.options(**QUOTED_CSV_OPTIONS).option("emptyValue", "").schema(schema).csv(path)
    return raw.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in schema.fields])


# Reference SQL (DuckDB dialect) of the typed scan, over the view csv_event_rows.
CSV_EVENT_SCAN_SQL = """
SELECT file_name, line_no, NULLIF(artist, '') AS artist, NULLIF(auth, '') AS auth,
       NULLIF(firstName, '') AS firstName, NULLIF(gender, '') AS gender,
       CAST(NULLIF(itemInSession, '') AS INT) AS itemInSession, NULLIF(lastName, '') AS lastName,
       CAST(NULLIF(length, '') AS DOUBLE) AS length, NULLIF(level, '') AS level,
       NULLIF(location, '') AS location, NULLIF(method, '') AS method, NULLIF(page, '') AS page,
       CAST(CAST(NULLIF(registration, '') AS DECIMAL(38, 6)) AS BIGINT) AS registration,
       CAST(NULLIF(sessionId, '') AS INT) AS sessionId, NULLIF(song, '') AS song,
       CAST(NULLIF(status, '') AS INT) AS status,
       CAST(CAST(NULLIF(ts, '') AS DECIMAL(38, 6)) AS BIGINT) AS ts,
       CAST(NULLIF(userId, '') AS INT) AS userId
FROM csv_event_rows WHERE line_no > 1
"""
