"""The warehouse: typed staging tables, a five-table star schema and its checks.

Raw JSON log lines are staged through a JSON-paths list and the song catalog
is staged by name; the star is then built from the staged rows:

* ``songplays`` pairs each play with **every** staged song whose artist name
  equals the play's artist (the match is on the artist name alone, so a play
  repeats once per song by that artist and unmatched plays vanish), numbered
  0, 1, 2, ... in a fixed order;
* ``users`` holds distinct listener rows from events of any page, so a
  listener who changed level appears twice;
* ``songs`` and ``artists`` hold distinct catalog rows;
* ``time`` holds the calendar parts of every staged event, repeats included.

Declared constraints (NOT NULL, VARCHAR widths) decide which candidate rows
are left out; keys are reported on, never enforced.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunesmith.functions.calendar import calendar_columns, timestamp_to_epoch_ms
from tunesmith.functions.casts import utf8_longer_than
from tunesmith.operators import checks
from tunesmith.operators.ids import dense_ids
from tunesmith.operators.topk import top_k
from tunesmith.schemas import (ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS,
                               STAR_TABLES, TIME, USERS, WAREHOUSE_TABLES, TableSpec)
from tunesmith.session import new_run_folder
from tunesmith.sources import definitions, sinks
from tunesmith.sources.catalog import stage_song_catalog
from tunesmith.sources.json_logs import stage_log_events

SONGPLAY_ORDER = ["start_time", "user_id", "session_id", "song_id", "artist_id", "level",
                  "location", "user_agent"]
MINUTE_MS = 60_000


@dataclass
class Staged:
    events: DataFrame
    rejected_lines: DataFrame
    songs: DataFrame
    rejected_songs: DataFrame


def stage(lines: DataFrame, jsonpaths: DataFrame, catalog: DataFrame) -> Staged:
    """Stage raw log lines and song records, keeping what each load rejects."""
    events, rejected_lines = stage_log_events(lines, jsonpaths)
    songs, rejected_songs = stage_song_catalog(catalog)
    return Staged(events, rejected_lines, songs, rejected_songs)


def _keep_valid(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows that meet the table's constraints on those of its columns that ``df`` has."""
    ok = F.lit(True)
    for c in spec.not_null:
        if c in df.columns:
            ok = ok & F.col(c).isNotNull()
    for c, n in spec.widths.items():
        if c in df.columns:
            ok = ok & ~utf8_longer_than(F.col(c), n)
    return df.where(ok)


def play_side(events: DataFrame) -> DataFrame:
    """The fact's columns that come from the log, and the artist name to match."""
    return events.where(F.col("page") == F.lit("NextSong")) \
        .select(F.col("ts").alias("start_time"), "user_id", "level", "session_id", "location", "user_agent",
                F.col("artist").alias("artist_name"))


def song_side(songs: DataFrame) -> DataFrame:
    """The fact's columns that come from the catalog, and the artist name to match."""
    return songs.select("song_id", "artist_id", "artist_name")


def valid_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact's rows before numbering: every (play, song) pair by artist name that meets the constraints.

    No constraint spans both sides, so each side is checked before the join.
    """
    return _keep_valid(play_side(events), SONGPLAYS).join(_keep_valid(song_side(songs), SONGPLAYS), "artist_name") \
        .select(*SONGPLAY_ORDER)


def songplays_per_user(events: DataFrame, songs: DataFrame) -> DataFrame:
    """``user_id`` and ``n``, the number of fact rows of each listener, without building these rows.

    A play makes as many rows as its artist has songs, so plays are counted per
    listener and artist and multiplied by the artist's songs.
    """
    plays = _keep_valid(play_side(events), SONGPLAYS).groupBy("artist_name", "user_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    catalog = _keep_valid(song_side(songs), SONGPLAYS).groupBy("artist_name").agg(F.count(F.lit(1)).alias("songs"))
    return plays.join(catalog, "artist_name").groupBy("user_id").agg(F.sum(F.col("plays") * F.col("songs")).alias("n"))


def count_pairs(events: DataFrame, songs: DataFrame) -> checks.Counter:
    """Counts (play, song) pairs that meet conditions on one side each, from one row per artist of either side."""
    def count(_: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
        counted = []
        for side, total in ((play_side(events), "plays"), (song_side(songs), "songs")):
            own = [F.count_if(condition).alias(c) for c, condition in conditions.items() if c in side.columns]
            counted.append(side.groupBy("artist_name").agg(F.count(F.lit(1)).alias(total), *own))
        plays, catalog = counted
        return plays.join(catalog, "artist_name").agg(
            *[F.coalesce(F.sum(F.col(c) * F.col("songs" if c in plays.columns else "plays")), F.lit(0)).alias(c)
              for c in conditions])

    return count


def songplays(events: DataFrame, songs: DataFrame, first_id: int | Column = 0) -> DataFrame:
    """The fact: valid pairs numbered from ``first_id`` without gaps.

    Ids follow start_time, user_id, session_id, song_id, artist_id, level,
    location, user_agent ascending, nulls first; equal rows take consecutive
    ids. Numbering runs per minute of start_time (see ``dense_ids``).
    """
    valid = valid_songplays(events, songs)
    order = [F.col(c).asc_nulls_first() for c in SONGPLAY_ORDER]
    bucket = F.floor(timestamp_to_epoch_ms(F.col("start_time")) / MINUTE_MS)
    numbered = dense_ids(valid, order, bucket, "songplay_id", first_id)
    return numbered.select(*SONGPLAYS.columns)


def user_candidates(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull()) \
        .select(*USERS.columns).distinct()


def users(events: DataFrame) -> DataFrame:
    """Distinct listener rows from events of any page; rows breaking a constraint left out."""
    return _keep_valid(user_candidates(events), USERS)


def song_candidates(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(*SONGS.columns).distinct()


def songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song rows of the staged catalog (a song with two records has two rows)."""
    return _keep_valid(song_candidates(staged_songs), SONGS)


def artist_candidates(staged_songs: DataFrame) -> DataFrame:
    return staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist rows, renamed; an artist whose records differ has several rows."""
    return _keep_valid(artist_candidates(staged_songs), ARTISTS)


def time_rows(events: DataFrame) -> DataFrame:
    """Calendar parts of every staged event (UTC, weekday Sunday = 0), repeats kept."""
    ms = timestamp_to_epoch_ms(F.col("ts"))
    parts = calendar_columns(ms, weekday="number")
    return events.select(F.col("ts").alias("start_time"), *[v.alias(k) for k, v in parts.items()])


def time_table(events: DataFrame) -> DataFrame:
    return _keep_valid(time_rows(events), TIME)


@dataclass
class Star:
    songplays: DataFrame
    users: DataFrame
    songs: DataFrame
    artists: DataFrame
    time: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"songplays": self.songplays, "users": self.users, "songs": self.songs,
                "artists": self.artists, "time": self.time}


def build_star(staged: Staged) -> Star:
    return Star(songplays(staged.events, staged.songs), users(staged.events), songs(staged.songs),
                artists(staged.songs), time_table(staged.events))


# ---------------------------------------------------------------- constraint reports

def candidates(staged: Staged) -> dict[str, DataFrame]:
    """The rows each dimension is built from, before rows breaking a constraint are left out."""
    return {
        "users": user_candidates(staged.events),
        "songs": song_candidates(staged.songs),
        "artists": artist_candidates(staged.songs),
        "time": time_rows(staged.events),
    }


def not_null_report(staged: Staged) -> DataFrame:
    """Nulls in every column the star declares NOT NULL, over the candidate rows."""
    fact = checks.null_counts(staged.events, SONGPLAYS.name, SONGPLAYS.not_null, count_pairs(staged.events, staged.songs))
    cand = candidates(staged)
    return _union([fact, *(checks.null_counts(cand[s.name], s.name, s.not_null) for s in STAR_TABLES if s.name in cand)])


def width_report(staged: Staged) -> DataFrame:
    """Candidate values longer than the star's declared widths, in UTF-8 bytes."""
    fact = checks.width_counts(staged.events, SONGPLAYS.name, SONGPLAYS.widths, count_pairs(staged.events, staged.songs))
    cand = candidates(staged)
    return _union([fact, *(checks.width_counts(cand[s.name], s.name, s.widths)
                           for s in STAR_TABLES if s.widths and s.name in cand)])


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row of the written star tables."""
    parts = [checks.duplicate_keys(tables[s.name], s.name, s.primary_key) for s in STAR_TABLES]
    return _union(parts)


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact values missing from the dimension each fact column references."""
    fact = tables["songplays"]
    refs = [("start_time", "time", "start_time"), ("user_id", "users", "user_id"),
            ("song_id", "songs", "song_id"), ("artist_id", "artists", "artist_id")]
    return _union([checks.missing_references(fact, c, tables[t], k) for c, t, k in refs])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- loading

@dataclass
class WarehouseTarget:
    """Where the warehouse lives: a catalog namespace and the folder holding its files."""

    namespace: str
    location: str
    buckets: int | None = None

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def name(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def bucket_count(self, spark: SparkSession) -> int:
        return self.buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))


REJECTS = ("rejected_log_lines", "rejected_songs")


def drop(spark: SparkSession, target: WarehouseTarget) -> None:
    """Drop the warehouse's tables, those stored by earlier sessions included.

    Their files are replaced when the tables are created again.
    """
    sinks.create_namespace(spark, target.namespace, target.location)
    sinks.drop_tables(spark, target.namespace, [*(t.name for t in WAREHOUSE_TABLES), *REJECTS])
    stored = [name for name, entry in definitions.current(spark, target.location).items() if not entry["dropped"]]
    if stored:
        definitions.record(spark, target.location, {name: {"dropped": True} for name in stored})


def detach(spark: SparkSession, target: WarehouseTarget) -> None:
    """Forget the warehouse's tables in this session; they stay stored, and :func:`attach` finds them."""
    sinks.drop_tables(spark, target.namespace, [*(t.name for t in WAREHOUSE_TABLES), *REJECTS])


def attach(spark: SparkSession, target: WarehouseTarget) -> dict[str, Row]:
    """Make the stored tables known to this session's catalog; the entries of all stored tables."""
    sinks.create_namespace(spark, target.namespace, target.location)
    there = {t.name for t in spark.catalog.listTables(target.namespace)}
    stored = definitions.current(spark, target.location)
    specs = {t.name: t for t in WAREHOUSE_TABLES}
    for name, entry in stored.items():
        if name not in there and not entry["dropped"]:
            spec = specs.get(name)
            sinks.attach_table(spark, target.namespace, name, target.path(name), spec and spec.schema,
                               spec and spec.dist_key, spec and spec.sort_key, entry["buckets"])
    return stored


def _save(spark: SparkSession, df: DataFrame, spec: TableSpec, target: WarehouseTarget, mode: str = "overwrite") -> None:
    sinks.save_table(df.select(*spec.columns), target.namespace, spec.name, target.path(spec.name),
                     dist_key=spec.dist_key, sort_key=spec.sort_key, buckets=target.bucket_count(spark), mode=mode)


def _record(spark: SparkSession, target: WarehouseTarget, names: Iterable[str]) -> None:
    definitions.record(spark, target.location, {name: {"buckets": target.bucket_count(spark)} for name in names})


def load(spark: SparkSession, staged: Staged, target: WarehouseTarget) -> DataFrame:
    """Reset the warehouse and write staging, rejects and the star; return row counts."""
    drop(spark, target)
    _save(spark, staged.events, STAGING_EVENTS, target)
    _save(spark, staged.songs, STAGING_SONGS, target)
    for df, name in zip((staged.rejected_lines, staged.rejected_songs), REJECTS):
        sinks.save_table(df, target.namespace, name, target.path(name))
    written = Staged(spark.table(target.name("staging_events")), staged.rejected_lines,
                     spark.table(target.name("staging_songs")), staged.rejected_songs)
    star = build_star(written)
    for spec in STAR_TABLES:
        _save(spark, star.tables()[spec.name], spec, target)
    _record(spark, target, [*(t.name for t in WAREHOUSE_TABLES), *REJECTS])
    return row_counts(spark, target)


def create_missing(spark: SparkSession, staged: Staged, target: WarehouseTarget) -> list[str]:
    """Create those of the warehouse's tables that don't exist yet, without rows; their names.

    Tables that an earlier session stored are attached. A folder with files that
    belong to no known table stops the job.
    """
    stored = attach(spark, target)
    there = {t.name for t in spark.catalog.listTables(target.namespace)}
    mode = lambda name: "overwrite" if name in stored else "errorifexists"  # a dropped table's files are replaced
    created = []
    for spec in WAREHOUSE_TABLES:
        if spec.name not in there:
            _save(spark, spark.createDataFrame([], spec.schema), spec, target, mode(spec.name))
            created.append(spec.name)
    for df, name in zip((staged.rejected_lines, staged.rejected_songs), REJECTS):
        if name not in there:
            sinks.save_table(spark.createDataFrame([], df.schema), target.namespace, name, target.path(name), mode=mode(name))
            created.append(name)
    if created:
        _record(spark, target, created)
    return created


def row_counts(spark: SparkSession, target: WarehouseTarget) -> DataFrame:
    """Rows each of the seven warehouse tables holds."""
    parts = [spark.table(target.name(t.name)).select(F.lit(t.name).alias("table_name"))
             for t in WAREHOUSE_TABLES]
    return _union(parts).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def append(spark: SparkSession, staged_lines: Staged, target: WarehouseTarget) -> DataFrame:
    """Append a later batch of staged log events to a warehouse, without reset.

    Tables that don't exist yet are created; if ``staging_songs`` is among them,
    the batch's songs are loaded first. Staged events go to ``staging_events``; ``time``, ``users`` and
    ``songplays`` receive the rows their builders make from this batch's
    events alone (songplays joined with all staged songs), fact ids continuing
    from the current maximum + 1. Nothing present is changed or removed.
    """
    if "staging_songs" in create_missing(spark, staged_lines, target):
        sinks.append_table(staged_lines.rejected_songs, target.namespace, "rejected_songs")
        for df, spec in ((staged_lines.songs, STAGING_SONGS), (songs(staged_lines.songs), SONGS),
                         (artists(staged_lines.songs), ARTISTS)):
            sinks.append_table(df, target.namespace, spec.name, spec.dist_key)
    # The batch is parsed once; its tables are made from what is written here.
    folder = f"{new_run_folder(spark, 'batch')}/staging_events"
    sinks.write_parquet(staged_lines.events.select(*STAGING_EVENTS.columns), folder)
    batch_events = spark.read.schema(STAGING_EVENTS.schema).parquet(folder)
    sinks.append_table(batch_events, target.namespace, "staging_events", STAGING_EVENTS.dist_key)
    sinks.append_table(staged_lines.rejected_lines, target.namespace, "rejected_log_lines")
    all_songs = spark.table(target.name("staging_songs"))
    current = spark.table(target.name("songplays")).agg(F.max("songplay_id")).first()[0]
    first_id = 0 if current is None else current + 1
    for df, spec in ((time_table(batch_events), TIME), (songplays(batch_events, all_songs, first_id), SONGPLAYS),
                     (users(batch_events), USERS)):
        sinks.append_table(df, target.namespace, spec.name, spec.dist_key)
    return row_counts(spark, target)


# ---------------------------------------------------------------- analyses on the star

def rows_per_user(facts: DataFrame) -> DataFrame:
    """``user_id`` and ``n``, as :func:`songplays_per_user`, from a stored fact."""
    return facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def top_listeners(per_user: DataFrame, users_dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` first names with the most fact rows, ties by name.

    Each fact row pairs with every users row of its user_id, so a listener
    with two levels counts twice and namesakes merge. ``per_user`` has the
    number of fact rows ``n`` of each ``user_id``, so the join sees one row per
    listener however skewed plays are.
    """
    pairs = per_user.join(users_dim.select("user_id", "first_name"), "user_id")
    counted = pairs.groupBy("first_name").agg(F.sum("n").alias("count"))
    return top_k(counted, k, [F.col("count").desc(), F.col("first_name").asc_nulls_first()])


def busiest_hours(time_dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours of the day with the most time rows (events of any page), ties by hour."""
    counted = time_dim.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counted, k, [F.col("count").desc(), F.col("hour").asc()])


def sample_reports(star: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """The top listeners and the busiest hours of a stored star, as ``report``, ``label`` and ``count``."""
    listeners = top_listeners(rows_per_user(star["songplays"]), star["users"], k)
    hours = busiest_hours(star["time"], k)
    return listeners.select(F.lit("listeners").alias("report"), F.col("first_name").alias("label"), "count") \
        .union(hours.select(F.lit("hours"), F.col("hour").cast("string"), "count"))


def matched_songplays(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the smallest ids among those holding both catalog ids."""
    both = facts.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    return top_k(both, n, [F.col("songplay_id").asc()])


def table_preview(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """``n`` rows of each star table, as (table_name, row_number, row as JSON)."""
    keys = {s.name: s.columns for s in STAR_TABLES}
    parts = []
    for name, df in tables.items():
        order = [F.col(c).asc_nulls_first() for c in keys.get(name, df.columns)]
        head = top_k(df, n, order)
        parts.append(head.select(F.lit(name).alias("table_name"),
                                 F.to_json(F.struct(*df.columns)).alias("row")))
    return _union(parts)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Over views log_json_lines and song_catalog. The JSON paths below are the
# warehouse's staging mapping, in staging-column order.

_FIELDS = [("artist", "$.artist", "text"), ("auth", "$.auth", "text"),
           ("first_name", "$.firstName", "text"), ("gender", "$.gender", "text"),
           ("iteminsession", "$.itemInSession", "int"), ("last_name", "$.lastName", "text"),
           ("length", "$.length", "double"), ("level", "$.level", "text"),
           ("location", "$.location", "text"), ("method", "$.method", "text"),
           ("page", "$.page", "text"), ("registration", "$.registration", "double"),
           ("session_id", "$.sessionId", "int"), ("song", "$.song", "text"),
           ("status", "$.status", "int"), ("ts", "$.ts", "ts"),
           ("user_agent", "$.userAgent", "text"), ("user_id", "$.userId", "user")]


def _sql_field(name: str, path: str, kind: str) -> str:
    raw = f"(CASE WHEN ok THEN json_extract_string(line, '{path}') END)"
    if kind == "int":
        return f"TRY_CAST({raw} AS INTEGER) AS {name}"
    if kind == "user":
        return f"TRY_CAST(NULLIF({raw}, '') AS INTEGER) AS {name}"
    if kind == "double":
        return f"TRY_CAST({raw} AS DOUBLE) AS {name}"
    if kind == "ts":
        return f"make_timestamp(TRY_CAST({raw} AS BIGINT) * 1000) AS {name}"
    return f"{raw} AS {name}"


_PARSED_SQL = (
    "SELECT log_file, line_no, line, ok, "
    + ", ".join(_sql_field(*f) for f in _FIELDS)
    + " FROM (SELECT *, COALESCE(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' "
    "AND starts_with(trim(line), '{') AND ends_with(trim(line), '}') END, false) AS ok "
    "FROM log_json_lines) v"
)
_REASON_SQL = (
    "CASE WHEN NOT ok THEN 'parse' "
    "WHEN auth IS NULL OR iteminsession IS NULL OR level IS NULL OR method IS NULL OR page IS NULL "
    "OR session_id IS NULL OR status IS NULL OR ts IS NULL THEN 'required' "
    "WHEN strlen(auth) > 15 OR strlen(first_name) > 15 OR strlen(last_name) > 15 OR strlen(gender) > 1 "
    "OR strlen(level) > 8 OR strlen(method) > 5 OR strlen(page) > 25 THEN 'width' END"
)
_COLS = ", ".join(f[0] for f in _FIELDS)

STAGED_EVENTS_SQL = (f"SELECT {_COLS}, log_file, line_no FROM "
                     f"(SELECT *, {_REASON_SQL} AS reason FROM ({_PARSED_SQL}) p) r WHERE reason IS NULL")
REJECTED_LINES_SQL = (f"SELECT log_file, line_no, line, reason FROM "
                      f"(SELECT *, {_REASON_SQL} AS reason FROM ({_PARSED_SQL}) p) r WHERE reason IS NOT NULL")
STAGED_SONGS_SQL = """
SELECT CAST(num_songs AS INT) AS num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
       artist_name, song_id, title, duration, CAST(year AS INT) AS year
FROM song_catalog
WHERE num_songs IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL AND song_id IS NOT NULL
  AND title IS NOT NULL AND duration IS NOT NULL AND strlen(artist_id) <= 25 AND strlen(song_id) <= 25
"""

_STAGED = f"staged_events AS ({STAGED_EVENTS_SQL}), staged_songs AS ({STAGED_SONGS_SQL})"

_PAIRS = """pairs AS (
  SELECT e.ts AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
  FROM staged_events e JOIN staged_songs s ON e.artist = s.artist_name WHERE e.page = 'NextSong')"""

_VALID_PAIRS = """valid_pairs AS (
  SELECT * FROM pairs WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND level IS NOT NULL
    AND song_id IS NOT NULL AND artist_id IS NOT NULL AND session_id IS NOT NULL AND user_agent IS NOT NULL
    AND strlen(level) <= 8 AND strlen(song_id) <= 20)"""

_FACT = f"""fact AS (
  SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in SONGPLAY_ORDER)}) - 1 AS BIGINT)
           AS songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
  FROM valid_pairs)"""

_USERS = """users_dim AS (
  SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staged_events WHERE user_id IS NOT NULL),
users_valid AS (
  SELECT * FROM users_dim WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND gender IS NOT NULL
    AND level IS NOT NULL AND strlen(first_name) <= 15 AND strlen(last_name) <= 15 AND strlen(gender) <= 1
    AND strlen(level) <= 8)"""

_TIME = """time_dim AS (
  SELECT ts AS start_time, CAST(hour(ts) AS INT) AS hour, CAST(day(ts) AS INT) AS day,
         CAST(weekofyear(ts) AS INT) AS week, CAST(month(ts) AS INT) AS month, CAST(year(ts) AS INT) AS year,
         CAST(dayofweek(ts) AS INT) AS weekday FROM staged_events)"""

_SONGS = """songs_dim AS (
  SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs),
songs_valid AS (SELECT * FROM songs_dim WHERE strlen(song_id) <= 20 AND strlen(artist_id) <= 20)"""

_ARTISTS = """artists_dim AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM staged_songs),
artists_valid AS (SELECT * FROM artists_dim WHERE strlen(artist_id) <= 20)"""

_ALL = f"WITH {_STAGED}, {_PAIRS}, {_VALID_PAIRS}, {_FACT}, {_USERS}, {_TIME}, {_SONGS}, {_ARTISTS}"

WAREHOUSE_SONGPLAYS_SQL = f"{_ALL} SELECT * FROM fact"
WAREHOUSE_USERS_SQL = f"{_ALL} SELECT * FROM users_valid"
WAREHOUSE_SONGS_SQL = f"{_ALL} SELECT * FROM songs_valid"
WAREHOUSE_ARTISTS_SQL = f"{_ALL} SELECT * FROM artists_valid"
WAREHOUSE_TIME_SQL = f"{_ALL} SELECT * FROM time_dim"
TOP_LISTENERS_SQL = f"""{_ALL}
SELECT first_name, COUNT(*) AS count FROM fact JOIN users_valid USING (user_id)
GROUP BY first_name ORDER BY count DESC, first_name ASC NULLS FIRST LIMIT 5"""
BUSIEST_HOURS_SQL = f"""{_ALL}
SELECT hour, COUNT(*) AS count FROM time_dim GROUP BY hour ORDER BY count DESC, hour LIMIT 5"""
MATCHED_SONGPLAYS_SQL = f"""{_ALL}
SELECT * FROM fact WHERE song_id IS NOT NULL AND artist_id IS NOT NULL ORDER BY songplay_id LIMIT 5"""


def _null_rows(table: str, source: str, cols: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows "
        f"FROM {source}" for c in cols)


def _width_rows(table: str, source: str, widths: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST({n} AS INT) AS max_bytes, "
        f"COUNT(*) FILTER (WHERE strlen({c}) > {n}) AS over_rows FROM {source}" for c, n in widths.items())


_CANDIDATE_SOURCES = {"songplays": "pairs", "users": "users_dim", "songs": "songs_dim",
                      "artists": "artists_dim", "time": "time_dim"}

CHECK_NOT_NULL_SQL = f"{_ALL} " + " UNION ALL ".join(
    _null_rows(s.name, _CANDIDATE_SOURCES[s.name], s.not_null) for s in STAR_TABLES)
CHECK_WIDTHS_SQL = f"{_ALL} " + " UNION ALL ".join(
    _width_rows(s.name, _CANDIDATE_SOURCES[s.name], s.widths) for s in STAR_TABLES if s.widths)
CHECK_PRIMARY_KEYS_SQL = f"""{_ALL}
SELECT 'songplays' AS table_name, CAST(songplay_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM fact
  GROUP BY songplay_id HAVING COUNT(*) > 1
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), COUNT(*) FROM users_valid GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs_valid GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists_valid GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), COUNT(*) FROM time_dim
  GROUP BY start_time HAVING COUNT(*) > 1"""
CHECK_FOREIGN_KEYS_SQL = f"""{_ALL}
SELECT 'start_time' AS column_name, strftime(start_time, '%Y-%m-%d %H:%M:%S.%g') AS missing_value,
       COUNT(*) AS rows FROM fact WHERE start_time NOT IN (SELECT start_time FROM time_dim) GROUP BY start_time
UNION ALL SELECT 'user_id', CAST(user_id AS VARCHAR), COUNT(*) FROM fact
  WHERE user_id NOT IN (SELECT user_id FROM users_valid) GROUP BY user_id
UNION ALL SELECT 'song_id', song_id, COUNT(*) FROM fact
  WHERE song_id NOT IN (SELECT song_id FROM songs_valid) GROUP BY song_id
UNION ALL SELECT 'artist_id', artist_id, COUNT(*) FROM fact
  WHERE artist_id NOT IN (SELECT artist_id FROM artists_valid) GROUP BY artist_id"""
WAREHOUSE_ROW_COUNTS_SQL = f"""{_ALL}
SELECT 'staging_events' AS table_name, COUNT(*) AS row_count FROM staged_events
UNION ALL SELECT 'staging_songs', COUNT(*) FROM staged_songs
UNION ALL SELECT 'songplays', COUNT(*) FROM fact
UNION ALL SELECT 'users', COUNT(*) FROM users_valid
UNION ALL SELECT 'songs', COUNT(*) FROM songs_valid
UNION ALL SELECT 'artists', COUNT(*) FROM artists_valid
UNION ALL SELECT 'time', COUNT(*) FROM time_dim"""
