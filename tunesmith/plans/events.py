"""Shared definitions over the parsed listening log.

* An *event* is a log row; rows with the same ``log_file`` and ``line_no``
  are copies of one event and count once.
* A *play* is an event whose page is ``NextSong``.
* A *listener* is a non-empty ``userId``.

Callers name the columns they need, so the scan reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


COPY_KEYS = ["log_file", "line_no"]
PLAY_PAGE = "NextSong"

# SQL (DuckDB dialect) for the same definitions, used by the reference queries of the analyses.
EVENTS_SQL = "SELECT DISTINCT ON (log_file, line_no) * FROM log_events"
PLAYS_SQL = f"SELECT * FROM ({EVENTS_SQL}) e WHERE page = '{PLAY_PAGE}'"


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def is_listener() -> Column:
    return F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))


def events(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct events: copies sharing file and line count once.

    Copies are equal in every column, so a distinct over the selected columns
    (with file and line) keeps exactly one of them. It plans as a hash
    aggregation combined map-side, with no sort and no per-column ``first``.
    """
    cols = list(columns) if columns is not None else [c for c in log.columns if c not in COPY_KEYS]
    keep = list(dict.fromkeys(cols + COPY_KEYS))
    return log.select(*keep).distinct()


def plays(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct play events (page ``NextSong``)."""
    cols = list(columns) if columns is not None else [c for c in log.columns if c not in COPY_KEYS]
    keep = list(dict.fromkeys(cols + ["page"] + COPY_KEYS))
    return events(log.select(*keep).where(is_play()), keep)


def listener_events(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct events of listeners (any page)."""
    keep = list(dict.fromkeys(list(columns) + ["userId"]))
    return events(log.select(*keep, *COPY_KEYS).where(is_listener()), keep)


def repeated_listener_events(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Events of listeners, copies included: for results that copies can't change, without a shuffle."""
    return log.where(is_listener()).select(*dict.fromkeys([*columns, "userId"]))


def listener_plays(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct plays of listeners."""
    keep = list(dict.fromkeys(list(columns) + ["userId"]))
    return plays(log.where(is_listener()), keep)
