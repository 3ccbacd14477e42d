"""Declared schemas of the inputs and of every table the jobs write.

Inputs are always read with these schemas, never inferred, so a job plans
the same way whatever files it finds and Catalyst can prune columns at the
scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, L, D, I, F = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.FloatType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Listening log as parsed from the player's daily JSON files, plus where each row arrived.
LOG_EVENTS = struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S), ("log_file", S), ("line_no", L),
)

# The seventeen CSV columns of the daily event files, in header order.
CSV_EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]

# One row per CSV line, every field still text.
CSV_EVENT_ROWS = struct(("file_name", S), ("line_no", L), *[(c, S) for c in CSV_EVENT_FIELDS])

# Raw JSON log lines for the warehouse load.
LOG_JSON_LINES = struct(("log_file", S), ("line_no", L), ("line", S))

# One record per song file of the catalog.
SONG_CATALOG = struct(
    ("num_songs", L), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", L),
)

# JSON path feeding each warehouse staging column, by position.
LOG_JSONPATHS = struct(("position", I), ("path", S))

INPUT_SCHEMAS = {
    "log_events": LOG_EVENTS,
    "csv_event_rows": CSV_EVENT_ROWS,
    "log_json_lines": LOG_JSON_LINES,
    "song_catalog": SONG_CATALOG,
    "log_jsonpaths": LOG_JSONPATHS,
}


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and the constraints it declares.

    ``not_null`` and ``widths`` (UTF-8 bytes) are checked by
    :mod:`tunesmith.operators.checks`; ``dist_key`` and ``sort_key`` decide the
    stored layout; ``primary_key`` is only reported on, never enforced.
    """

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    primary_key: str | None = None
    dist_key: str | None = None
    sort_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Warehouse staging columns in load order; the JSON-paths list maps onto these by position.
STAGING_EVENTS = TableSpec(
    "staging_events",
    struct(
        ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("iteminsession", I),
        ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", D), ("session_id", I), ("song", S), ("status", I),
        ("ts", TS), ("user_agent", S), ("user_id", I),
    ),
    not_null=("auth", "iteminsession", "level", "method", "page", "session_id", "status", "ts"),
    widths={"auth": 15, "first_name": 15, "last_name": 15, "gender": 1, "level": 8,
            "method": 5, "page": 25},
    dist_key="song",
    sort_key="artist",
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    struct(
        ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
        ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
        ("duration", D), ("year", I),
    ),
    not_null=("num_songs", "artist_id", "artist_name", "song_id", "title", "duration"),
    widths={"artist_id": 25, "song_id": 25},
    dist_key="title",
    sort_key="artist_id",
)

SONGPLAYS = TableSpec(
    "songplays",
    struct(
        ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S),
        ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
    ),
    not_null=("start_time", "user_id", "level", "song_id", "artist_id", "session_id", "user_agent"),
    widths={"level": 8, "song_id": 20},
    primary_key="songplay_id",
    dist_key="song_id",
    sort_key="songplay_id",
)

USERS = TableSpec(
    "users",
    struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)),
    not_null=("user_id", "first_name", "last_name", "gender", "level"),
    widths={"first_name": 15, "last_name": 15, "gender": 1, "level": 8},
    primary_key="user_id",
    sort_key="user_id",
)

SONGS = TableSpec(
    "songs",
    struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)),
    not_null=("song_id", "title", "artist_id", "duration"),
    widths={"song_id": 20, "artist_id": 20},
    primary_key="song_id",
    dist_key="song_id",
    sort_key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)),
    not_null=("artist_id", "name"),
    widths={"artist_id": 20},
    primary_key="artist_id",
    sort_key="artist_id",
)

TIME = TableSpec(
    "time",
    struct(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
           ("year", I), ("weekday", I)),
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    primary_key="start_time",
    sort_key="start_time",
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR_TABLES

# Lake star schema: the same five names, computed differently (see plans.lake).
LAKE_SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", L), ("duration", D))
LAKE_ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D),
                      ("longitude", D))
LAKE_USERS = struct(("user_id", S), ("first_name", S), ("last_name", S), ("gender", S),
                    ("level", S))
LAKE_TIME = struct(("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I),
                   ("year", I), ("weekday", S))
LAKE_SONGPLAYS = struct(
    ("songplay_id", L), ("start_time", DT), ("user_id", S), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S), ("month", I),
    ("year", I),
)

# Play extract written by the keyed job: eleven text columns.
PLAY_EXTRACT_FIELDS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]
PLAY_EXTRACT = struct(*[(c, S) for c in PLAY_EXTRACT_FIELDS])
