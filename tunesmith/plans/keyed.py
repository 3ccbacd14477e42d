"""Tables keyed for one lookup each, loaded from the daily event CSVs.

Each keyed table has a partition key and a clustering key. A load is an
upsert: within a load and across loads, a row replaces an earlier row with
the same primary key, "earlier" meaning input order (file name by bytes,
then line number). Every stored row keeps its input position
(``src_file``, ``src_line``), so merging a later load is the same
last-write-wins aggregation as the first load, and repeating a load changes
nothing.

Tables are written in a range layout (rows of one partition key together,
sorted by the clustering key), so a lookup on the whole partition key reads
only the row groups that can hold it. A later load writes again only the files
that hold keys it changes; new keys get files of their own. Which files make
up a table is kept beside them (:mod:`tunesmith.sources.definitions`), so any
session finds it by its name.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunesmith.functions.casts import blank_to_null, required_int, required_text, strict_double, strict_int
from tunesmith.operators.dedup import last_write_wins
from tunesmith.session import new_run_folder
from tunesmith.sources import definitions, sinks
from tunesmith.schemas import PLAY_EXTRACT_FIELDS
from tunesmith.sources.csv_events import play_extract, write_quoted_csv

ORDER = ["src_file", "src_line"]


@dataclass(frozen=True)
class KeyedTable:
    name: str
    partition_key: tuple[str, ...]
    clustering_key: tuple[str, ...]
    columns: tuple[str, ...]
    #: For declared tables the extract's column and the type (text, int or float) of each column.
    sources: tuple[tuple[str, str], ...] = ()

    @property
    def primary_key(self) -> list[str]:
        return list(self.partition_key) + list(self.clustering_key)

    @property
    def values(self) -> list[str]:
        return [c for c in self.columns if c not in self.primary_key]


def declare(name: str, columns: dict[str, tuple[str, str]], partition_key: Sequence[str],
            clustering_key: Sequence[str]) -> KeyedTable:
    """A keyed table for any question: ``columns`` gives the extract's column and the type for each new name."""
    for column, (source, kind) in columns.items():
        if source not in PLAY_EXTRACT_FIELDS or kind not in TYPES:
            raise ValueError(f"column {column}: no {source} as {kind} in the extract")
    if missing := {*partition_key, *clustering_key} - set(columns):
        raise ValueError(f"keys without a column: {sorted(missing)}")
    return KeyedTable(name, tuple(partition_key), tuple(clustering_key), tuple(columns), tuple(columns.values()))


SONGS_PER_SESSION = KeyedTable("songs_per_session", ("sessionId",), ("itemInSession",),
                               ("artist", "song", "length", "sessionId", "itemInSession"))
SONGS_PER_USER_PER_SESSION = KeyedTable(
    "songs_per_user_per_session", ("user_id", "sessionId"), ("itemInSession",),
    ("artist", "song", "first_name", "last_name", "user_id", "sessionId", "itemInSession"))
SONGS_PER_USER = KeyedTable("songs_per_user", ("song",), ("user_id",),
                            ("first_name", "last_name", "song", "user_id"))
KEYED_TABLES = (SONGS_PER_SESSION, SONGS_PER_USER_PER_SESSION, SONGS_PER_USER)


#: Columns that tables name otherwise than the extract does, and the extract's whole numbers.
NAMES = {"first_name": "firstName", "last_name": "lastName", "user_id": "userId"}
WHOLE_NUMBERS = ("sessionId", "itemInSession", "userId")


TYPES = {"text": lambda text: text, "int": strict_int, "float": lambda text: strict_double(text).cast("float")}


def _projection(table: KeyedTable) -> list[Column]:
    """Extract columns, converted, under the table's names; blank keys fail the load.

    A table may have any column of the extract, by its name there or one of ``NAMES``.
    """
    def converted(column: str) -> Column:
        name = NAMES.get(column, column)
        if name in WHOLE_NUMBERS:
            return required_int(F.col(name), name)
        text = required_text(F.col(name), name) if column in table.primary_key else F.col(name)
        return blank_to_null(text).cast("float") if name == "length" else text

    def declared(column: str, source: str, kind: str) -> Column:
        text = required_text(F.col(source), source) if column in table.primary_key else F.col(source)
        return TYPES[kind](text)

    if table.sources:
        return [declared(c, *source).alias(c) for c, source in zip(table.columns, table.sources)]
    return [converted(c).alias(c) for c in table.columns]


def keyed_rows(extract: DataFrame, table: KeyedTable) -> DataFrame:
    """One row per primary key from the last extract row with that key, input order kept."""
    rows = extract.select(*_projection(table), F.col("file_name").alias("src_file"),
                          F.col("line_no").alias("src_line"))
    return last_write_wins(rows, table.primary_key, ORDER, table.values)


def view(df: DataFrame, table: KeyedTable) -> DataFrame:
    """The table's own columns, without the stored input position."""
    return df.select(*table.columns)


@dataclass
class KeyedStore:
    """A namespace and the folder holding its keyed tables."""

    namespace: str
    location: str

    def folder(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}"

    def entry(self, spark: SparkSession, name: str) -> Row | None:
        """What is stored of a table: its files, declaration and the last batch merged from a stream."""
        key = f"{self.namespace}.{name}"
        found = definitions.current(spark, self.location, key).get(key)
        return None if found is None or found["dropped"] else found


def create_namespace(spark: SparkSession, store: KeyedStore) -> None:
    sinks.create_namespace(spark, store.namespace, store.location)


def load(spark: SparkSession, extract: DataFrame, store: KeyedStore,
         tables: tuple[KeyedTable, ...] = KEYED_TABLES) -> None:
    """Upsert an extract into the keyed tables, creating those that do not exist yet."""
    for table in tables:
        upsert(spark, keyed_rows(extract, table), store, table)


def upsert(spark: SparkSession, incoming: DataFrame, store: KeyedStore, table: KeyedTable,
           position: int | None = None) -> None:
    """Merge rows of :func:`keyed_rows` into one keyed table, creating it if it does not exist yet.

    Readers see the previous version until the new one is recorded, in one step:
    a stop at any point leaves the old version or the new one. ``position`` is
    kept with it.
    """
    create_namespace(spark, store)
    entry = store.entry(spark, table.name)
    columns = [*table.primary_key, *ORDER, *table.values]
    version = f"v-{uuid.uuid4().hex[:12]}"
    kept: list[str] = []
    if entry:
        held = _read(spark, store, table.name, entry["files"]).withColumn("_file", F.col("_metadata.file_path"))
        there = held.select(*table.primary_key, F.struct(*ORDER).alias("_held"), "_file")
        # Only rows that are newer than the stored row of their key change anything.
        folder = new_run_folder(spark, "upsert")
        sinks.write_parquet(incoming.select(*columns).join(there, table.primary_key, "left")
                            .where(F.col("_held").isNull() | (F.struct(*ORDER) > F.col("_held"))).drop("_held"), folder)
        changed = spark.read.parquet(folder)
        touched = changed.where("_file is not null").select("_file").distinct().collect()  # some of the table's files
        rewritten = ["/".join(r["_file"].rsplit("/", 2)[1:]) for r in touched]
        kept = sorted(set(entry["files"]) - set(rewritten))
        incoming = changed.select(*columns)
        if rewritten:
            stay = _read(spark, store, table.name, rewritten).join(incoming, table.primary_key, "left_anti")
            incoming = incoming.unionByName(stay.select(*columns))
        if changed.isEmpty():
            version = None
    files = kept
    if version:
        path = f"{store.folder(table.name)}/{version}"
        sinks.range_layout(incoming.select(*columns), table.partition_key, table.clustering_key).write.parquet(path)
        files = kept + [f"{version}/{f.rsplit('/', 1)[1]}" for f in spark.read.parquet(path).inputFiles()]
    if version or position is not None:
        definitions.record(spark, store.location, {f"{store.namespace}.{table.name}": {
            "files": files, "declaration": json.dumps(asdict(table)), "position": position}})


def _read(spark: SparkSession, store: KeyedStore, name: str, files: Sequence[str]) -> DataFrame:
    return spark.read.parquet(*[f"{store.folder(name)}/{f}" for f in files])


def stored(spark: SparkSession, store: KeyedStore, table: KeyedTable | str) -> DataFrame:
    """A keyed table by its name, whichever session stored it. By name alone it has only its own columns."""
    name = table if isinstance(table, str) else table.name
    entry = store.entry(spark, name)
    if entry is None:
        raise ValueError(f"no table {name} in {store.namespace} at {store.location}")
    rows = _read(spark, store, name, entry["files"])
    return rows.select(*json.loads(entry["declaration"])["columns"]) if isinstance(table, str) else rows


def row_counts(spark: SparkSession, store: KeyedStore) -> DataFrame:
    parts = [stored(spark, store, t).select(F.lit(t.name).alias("table_name")) for t in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def run_etl(spark: SparkSession, csv_rows: DataFrame, store: KeyedStore, extract_path: str) -> DataFrame:
    """Extract plays from the CSV rows, write the quoted extract file and load the keyed tables."""
    extract = play_extract(csv_rows)
    write_quoted_csv(extract.select(*PLAY_EXTRACT_FIELDS), extract_path)
    load(spark, extract, store)
    return row_counts(spark, store)


# ---------------------------------------------------------------- lookups

def song_at_session_item(table_df: DataFrame, session_id: int, item: int) -> DataFrame:
    """artist, song and length played at one session and item (zero or one row)."""
    hit = table_df.where((F.col("sessionId") == F.lit(session_id))
                         & (F.col("itemInSession") == F.lit(item)))
    return hit.select("artist", "song", "length")


def user_session_playlist(table_df: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """A listener's songs in one session, in play (clustering) order."""
    hit = table_df.where((F.col("user_id") == F.lit(user_id)) & (F.col("sessionId") == F.lit(session_id)))
    return hit.orderBy("itemInSession").select("itemInSession", "artist", "song", "first_name", "last_name")


def song_listeners(table_df: DataFrame, title: str) -> DataFrame:
    """Everyone who played a title (exact text), one row per user id, in user id order."""
    hit = table_df.where(F.col("song") == F.lit(title))
    return hit.orderBy("user_id").select("user_id", "first_name", "last_name")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Over the view csv_event_rows. Input order is file name then line.

PLAY_EXTRACT_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId,
       file_name, line_no
FROM csv_event_rows WHERE line_no > 1 AND artist <> ''
"""
_LAST = "row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) = 1"
SONGS_PER_SESSION_SQL = f"""
SELECT artist, song, CAST(length AS FLOAT) AS length, CAST(sessionId AS INT) AS sessionId,
       CAST(itemInSession AS INT) AS itemInSession
FROM ({PLAY_EXTRACT_SQL}) e
QUALIFY {_LAST.format(key="CAST(sessionId AS INT), CAST(itemInSession AS INT)")}
"""
SONGS_PER_USER_PER_SESSION_SQL = f"""
SELECT artist, song, firstName AS first_name, lastName AS last_name, CAST(userId AS INT) AS user_id,
       CAST(sessionId AS INT) AS sessionId, CAST(itemInSession AS INT) AS itemInSession
FROM ({PLAY_EXTRACT_SQL}) e
QUALIFY {_LAST.format(key="CAST(userId AS INT), CAST(sessionId AS INT), CAST(itemInSession AS INT)")}
"""
SONGS_PER_USER_SQL = f"""
SELECT firstName AS first_name, lastName AS last_name, song, CAST(userId AS INT) AS user_id
FROM ({PLAY_EXTRACT_SQL}) e
QUALIFY {_LAST.format(key="song, CAST(userId AS INT)")}
"""
LISTENERS_PER_LOCATION_SQL = f"""
SELECT location, CAST(userId AS INT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({PLAY_EXTRACT_SQL}) e
QUALIFY {_LAST.format(key="location, CAST(userId AS INT)")}
"""
PLAY_EXTRACT_LINE_COUNT_SQL = f"SELECT COUNT(*) AS rows, COUNT(*) + 1 AS lines FROM ({PLAY_EXTRACT_SQL}) e"
KEYED_ROW_COUNTS_SQL = f"""
SELECT 'songs_per_session' AS table_name, COUNT(*) AS row_count FROM ({SONGS_PER_SESSION_SQL}) a
UNION ALL SELECT 'songs_per_user_per_session', COUNT(*) FROM ({SONGS_PER_USER_PER_SESSION_SQL}) b
UNION ALL SELECT 'songs_per_user', COUNT(*) FROM ({SONGS_PER_USER_SQL}) c
"""
_FIRST_PLAY = f"(SELECT * FROM ({PLAY_EXTRACT_SQL}) e ORDER BY file_name, line_no LIMIT 1)"
# Lookups with their default keys: those of the first play in input order.
SONG_AT_SESSION_ITEM_SQL = f"""
SELECT t.artist, t.song, t.length FROM ({SONGS_PER_SESSION_SQL}) t, {_FIRST_PLAY} f
WHERE t.sessionId = CAST(f.sessionId AS INT) AND t.itemInSession = CAST(f.itemInSession AS INT)
"""
USER_SESSION_PLAYLIST_SQL = f"""
SELECT t.itemInSession, t.artist, t.song, t.first_name, t.last_name
FROM ({SONGS_PER_USER_PER_SESSION_SQL}) t, {_FIRST_PLAY} f
WHERE t.user_id = CAST(f.userId AS INT) AND t.sessionId = CAST(f.sessionId AS INT)
ORDER BY t.itemInSession
"""
SONG_LISTENERS_SQL = f"""
SELECT t.user_id, t.first_name, t.last_name FROM ({SONGS_PER_USER_SQL}) t, {_FIRST_PLAY} f
WHERE t.song = f.song ORDER BY t.user_id
"""
