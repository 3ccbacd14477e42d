"""The data lake: a five-table star schema written as Parquet folders.

It differs from the warehouse on purpose:

* songs and artists keep **one** record per id (a fixed choice: the smallest
  record, nulls last), users one row per listener from the latest play;
* the fact matches plays to songs on title **and exact duration** with a left
  join, so unmatched plays stay with null ids, and a play matching two songs
  gives two rows;
* ``songplays.start_time`` is the play's UTC **date**; ``time`` holds each
  distinct play timestamp with a named weekday.

``run`` writes songs (by year and artist_id), artists, users, time (by year
and month) and songplays (by year and month), each replacing its folder, and
reads songs back from disk for the fact, so the fact matches what readers of the folder see.

``add_files`` adds later log files to these folders, ``add_songs`` later song
records, ``erase_listeners`` removes listeners, and ``compact`` merges small files. All leave partitions that
they don't concern as they are. Three more folders tell them what they can't see in the tables:
``last_plays`` has the position in the log of each listener's latest play,
``loaded_files`` the log files that are in, and ``rewrites`` which partitions are being replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesmith.functions.calendar import calendar_columns, epoch_ms_to_timestamp, month, utc_date, year
from tunesmith.operators.dedup import last_write_wins, smallest_record
from tunesmith.operators.ids import unique_ids
from tunesmith.plans.events import is_play
from tunesmith.schemas import LAKE_ARTISTS, LAKE_SONGPLAYS, LAKE_SONGS, LAKE_TIME, LAKE_USERS
from tunesmith.session import cut_lineage, new_run_folder
from tunesmith.sources.folders import count_in_folders, disk_folder, read_folders
from tunesmith.sources.partitions import TARGET_BYTES, files_for, finish_rewrites, forget_rewrites, partition_files, replace_partitions
from tunesmith.sources.sinks import write_parquet

LAYOUT = {
    "songs": ("year", "artist_id"),
    "artists": (),
    "users": (),
    "time": ("year", "month"),
    "songplays": ("year", "month"),
}
# How partitioned writes share work: songs make one small folder per (year, artist).
SPREAD = {"songs": "folders", "time": "ranges", "songplays": "rows"}
SCHEMAS = {"songs": LAKE_SONGS, "artists": LAKE_ARTISTS, "users": LAKE_USERS, "time": LAKE_TIME,
           "songplays": LAKE_SONGPLAYS}


def songs(catalog: DataFrame) -> DataFrame:
    """One row per song id: the record with the smallest (title, artist_id, year, duration)."""
    picked = smallest_record(catalog.select("song_id", "title", "artist_id", "year", "duration"),
                             ["song_id"], ["title", "artist_id", "year", "duration"], [])
    return picked.select(*LAKE_SONGS.names)


def artists(catalog: DataFrame) -> DataFrame:
    """One row per artist id, renamed, from the smallest (name, location, latitude, longitude)."""
    renamed = catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    picked = smallest_record(renamed, ["artist_id"], ["name", "location", "latitude", "longitude"], [])
    return picked.select(*LAKE_ARTISTS.names)


LAST_PLAY = ["ts", "log_file", "line_no"]
LISTENER = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}


def last_plays(log: DataFrame) -> DataFrame:
    """The latest play of every listener who played a song: the greatest (ts, log_file, line_no)."""
    plays = log.where(is_play()).select("userId", *LAST_PLAY, *LISTENER)
    return last_write_wins(plays, ["userId"], LAST_PLAY, list(LISTENER)) \
        .withColumnsRenamed({"userId": "user_id", **LISTENER})


def users(log: DataFrame) -> DataFrame:
    """One row per listener who played a song, from their latest play.

    A listener who upgraded shows the level of that play.
    """
    return last_plays(log).select(*LAKE_USERS.names)


def time(log: DataFrame) -> DataFrame:
    """Calendar parts (UTC) of each distinct play timestamp; weekday as 'Mon'..'Sun'."""
    ts = log.where(is_play()).select("ts").distinct()
    parts = calendar_columns(F.col("ts"), weekday="name")
    return ts.select(epoch_ms_to_timestamp("ts").alias("start_time"),
                     *[v.alias(k) for k, v in parts.items()])


def songplay_rows(log: DataFrame, songs_table: DataFrame) -> DataFrame:
    """Every play (repeats kept) with catalog ids where title and exact duration match.

    Keeps ``ts``, ``log_file`` and ``line_no`` so that callers can number the
    rows. The join is a plain equi-join on (title, duration): the planner
    picks broadcast or sort-merge from runtime sizes, and AQE splits a hot song.
    """
    plays = log.where(is_play()).select("ts", "log_file", "line_no", "userId", "level", "sessionId",
                                        "location", "userAgent", "song", "length")
    catalog = songs_table.select("song_id", "artist_id", F.col("title").alias("_title"),
                                 F.col("duration").alias("_duration"))
    joined = plays.join(catalog, (plays["song"] == catalog["_title"])
                        & (plays["length"] == catalog["_duration"]), "left")
    d = utc_date(F.col("ts"))
    return joined.select(
        "ts", "log_file", "line_no",
        d.alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        month(d).alias("month"), year(d).alias("year"))


def songplays(log: DataFrame, songs_table: DataFrame) -> DataFrame:
    """The lake fact: :func:`songplay_rows` with unique ids; start_time is the UTC date."""
    return unique_ids(songplay_rows(log, songs_table), "songplay_id").select(*LAKE_SONGPLAYS.names)


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite", first_id: int = 0) -> None:
    """Replace the folder of lake table ``name`` below ``root``, or append to it.

    Fact rows (:func:`songplay_rows`) get their unique ids as they are written.
    """
    is_fact = name == "songplays"
    columns = [c for c in SCHEMAS[name].names if not is_fact or c != "songplay_id"]
    write_parquet(df.select(*columns), f"{root.rstrip('/')}/{name}", LAYOUT[name], mode, SPREAD.get(name, "rows"),
                  "songplay_id" if is_fact else None, first_id)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a lake folder back with its declared schema; partition columns are restored."""
    schema, path = SCHEMAS[name], f"{root.rstrip('/')}/{name}"
    if SPREAD.get(name) == "folders":
        return read_folders(spark, path, schema, LAYOUT[name])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def run(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Build and write the five lake folders (songs first); rows each folder holds afterwards.

    Each write replaces its whole folder, so running again after a stopped
    run leaves exactly one clean run's rows: partial files and stale
    partitions of the stopped run are removed with the folder's old content.
    """
    forget_rewrites(spark, root)
    write_table(songs(catalog), root, "songs")
    write_table(artists(catalog), root, "artists")
    write_parquet(last_plays(log), f"{root.rstrip('/')}/last_plays")
    write_table(spark.read.parquet(f"{root.rstrip('/')}/last_plays"), root, "users")
    write_table(time(log), root, "time")
    # The written songs lie in a folder per artist; the catalog gives the same rows without listing them.
    write_table(songplay_rows(log, songs(catalog)), root, "songplays")
    write_parquet(log.select("log_file").distinct().withColumn("load", F.lit(0)), f"{root.rstrip('/')}/loaded_files")
    return folder_counts(spark, root)


#: Fact ids of the n-th later load start at n times this; a load's own ids stay below it.
IDS_PER_LOAD = 1 << 50


def add_files(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Add the files of ``log`` that aren't in the lake yet; rows each folder holds afterwards.

    The folders end up as :func:`run` over all files would write them, but for
    the fact's ids; rows that are there keep theirs. Plays go to the month of
    their own time. ``songs`` and ``artists`` stay, so ``catalog`` must be the one
    they were made of. Repeating a load changes nothing, and a load that was
    stopped is put right by the next one.
    """
    finish_rewrites(spark, root, SCHEMAS)
    at = lambda name: f"{root.rstrip('/')}/{name}"
    loaded = spark.read.parquet(at("loaded_files"))
    new_files = cut_lineage(log.select("log_file").distinct().join(loaded, "log_file", "left_anti"))
    if new_files.isEmpty():
        return folder_counts(spark, root)
    load = loaded.agg(F.max("load")).first()[0] + 1
    # Facts with ids of this load are from an attempt that was stopped.
    remove_rows(spark, root, "songplays", F.col("songplay_id") >= F.lit(load * IDS_PER_LOAD))

    new = log.join(new_files, "log_file", "left_semi")
    write_table(songplay_rows(new, songs(catalog)), root, "songplays", "append", load * IDS_PER_LOAD)
    new_times = time(new).join(read_table(spark, root, "time").select("start_time"), "start_time", "left_anti")
    write_table(cut_lineage(new_times), root, "time", "append")
    both = spark.read.parquet(at("last_plays")).unionByName(last_plays(new))
    latest = last_write_wins(both, ["user_id"], LAST_PLAY, list(LISTENER.values()))
    write_parquet(cut_lineage(latest), at("last_plays"))
    write_table(spark.read.parquet(at("last_plays")), root, "users")
    # The load counts from here on.
    write_parquet(new_files.withColumn("load", F.lit(load)).coalesce(1), at("loaded_files"), mode="append")
    return folder_counts(spark, root)


def _among(keys: Sequence[str], partitions: Sequence[Sequence]) -> Column:
    """Whether a row is in one of the given partitions."""
    return reduce(or_, [reduce(and_, [F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(keys, p)]) for p in partitions], F.lit(False))


def _replace(spark: SparkSession, root: str, name: str, copy: str, partitions: Sequence[tuple],
             target_bytes: int = TARGET_BYTES) -> None:
    """Put the content of ``copy`` in the place of partitions of a table, in files of about ``target_bytes``."""
    path, keys = f"{root.rstrip('/')}/{name}", LAYOUT[name]
    sizes = partition_files(spark, path, keys).where(_among(keys, partitions)).select(*keys, files_for(F.col("bytes"), target_bytes))
    files = dict.fromkeys(partitions, 1) | {tuple(r)[:-1]: r[-1] for r in sizes.collect()}
    replace_partitions(spark, root, name, SCHEMAS[name], keys, copy, files)


def remove_rows(spark: SparkSession, root: str, name: str, gone: Column) -> None:
    """Remove the rows of a partitioned table for which ``gone`` is true.

    Only partitions that hold such rows are written again, from a copy of what
    stays in them. No file that held a removed row is left.
    """
    keys, table = LAYOUT[name], read_table(spark, root, name)
    touched = [tuple(r) for r in table.where(gone).select(*keys).distinct().collect()]  # some of the months that the lake covers
    if touched:
        copy = new_run_folder(spark, "lake-rest")
        write_parquet(table.where(_among(keys, touched) & ~F.coalesce(gone, F.lit(False))), copy, keys, spread="tasks")
        _replace(spark, root, name, copy, touched)


def compact(spark: SparkSession, root: str, name: str = "songplays", target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files that appends leave in a partitioned table; files and rows of each partition.

    A partition gets at most one file per started ``target_bytes`` of its size.
    One that has no more than that stays as it is. Rows don't change. After a
    stop at any point, the next call completes the work.
    """
    finish_rewrites(spark, root, SCHEMAS)
    path, keys = f"{root.rstrip('/')}/{name}", LAYOUT[name]
    before = cut_lineage(partition_files(spark, path, keys))
    many = [tuple(r) for r in before.where(F.col("files") > files_for(F.col("bytes"), target_bytes)).select(*keys).collect()]
    if many:
        copy = new_run_folder(spark, "lake-merged")
        write_parquet(read_table(spark, root, name).where(_among(keys, many)), copy, keys, spread="tasks")
        _replace(spark, root, name, copy, many, target_bytes)
    rows = read_table(spark, root, name).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    same = lambda a, b: reduce(and_, [a[k].eqNullSafe(b[k]) for k in keys])
    after = partition_files(spark, path, keys)
    return before.join(after, same(before, after)).join(rows, same(before, rows), "left").select(
        *[before[k] for k in keys], F.coalesce("row_count", F.lit(0)).alias("row_count"),
        before["files"].alias("files_before"), after["files"].alias("files_after"))


def add_songs(spark: SparkSession, log: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Add song records that came later, and match the plays in the lake to them; rows each folder holds afterwards.

    The folders end up as :func:`run` over all records would write them, but for
    the fact's ids. Facts that keep their song keep their id too. ``log`` must hold the log files that
    are in the lake, since the fact has no titles; other files and erased
    listeners are left out. Only months in which a match changes are written again.
    Songs come last, so repeating a load changes nothing, and one that was stopped can be repeated.
    """
    finish_rewrites(spark, root, SCHEMAS)
    old = cut_lineage(read_table(spark, root, "songs"))  # its many files are opened once
    coming = songs(records)
    at_hand = old.join(coming.select("song_id"), "song_id", "left_semi").select(*old.columns)
    # A record of a known song counts only if it would have been chosen before the stored one.
    new = cut_lineage(songs(at_hand.unionByName(coming)).subtract(at_hand))
    replaced = cut_lineage(old.join(new, "song_id", "left_semi").select(*old.columns))
    if not new.isEmpty():
        _match_again(spark, log, root, old.join(new, "song_id", "left_anti").select(*old.columns), new, replaced)

    known = read_table(spark, root, "artists")
    named = smallest_record(known.unionByName(artists(records)), ["artist_id"], ["name", "location", "latitude", "longitude"], [])
    named = cut_lineage(named.select(*LAKE_ARTISTS.names))
    if not named.subtract(known).isEmpty():
        write_table(named, root, "artists")
    if not replaced.isEmpty():
        write_table(cut_lineage(old.join(new, "song_id", "left_anti").select(*old.columns).unionByName(new)), root, "songs")
    elif not new.isEmpty():
        write_table(new, root, "songs", "append")
    return folder_counts(spark, root)


def _match_again(spark: SparkSession, log: DataFrame, root: str, kept: DataFrame, new: DataFrame, replaced: DataFrame) -> None:
    """Write the months again in which plays match ``new`` songs or lose ``replaced`` ones; ``kept`` are all others."""
    loaded = spark.read.parquet(f"{root.rstrip('/')}/loaded_files")
    load = loaded.agg(F.max("load")).first()[0] + 1
    # Facts with these ids are from added files whose load was stopped; from here on the ids are taken.
    remove_rows(spark, root, "songplays", F.col("songplay_id") >= F.lit(load * IDS_PER_LOAD))
    write_parquet(spark.createDataFrame([(None, load)], loaded.schema), f"{root.rstrip('/')}/loaded_files", mode="append")
    listeners = spark.read.parquet(f"{root.rstrip('/')}/last_plays").select("user_id")
    there = log.where(is_play()).join(loaded, "log_file", "left_semi")
    there = there.join(listeners, there["userId"].eqNullSafe(listeners["user_id"]), "left_semi")

    facts, keys = read_table(spark, root, "songplays"), LAYOUT["songplays"]
    matched = songplay_rows(there, new).where(F.col("song_id").isNotNull())
    lost = facts.join(replaced, "song_id", "left_semi")
    months = [tuple(r) for r in matched.select(*keys).union(lost.select(*keys)).distinct().collect()]  # some of those the lake covers
    if not months:
        return
    unmatched = songplay_rows(there, kept.unionByName(new)).where(F.col("song_id").isNull())
    columns = [c for c in LAKE_SONGPLAYS.names if c != "songplay_id"]
    copy = new_run_folder(spark, "lake-matched")
    write_parquet(matched.unionByName(unmatched).where(_among(keys, months)).select(*columns), copy, keys,
                  id_col="songplay_id", first_id=load * IDS_PER_LOAD)
    same = facts.where(_among(keys, months) & F.col("song_id").isNotNull()).join(new, "song_id", "left_anti")
    write_parquet(same.select(*facts.columns), copy, keys, "append")
    _replace(spark, root, "songplays", copy, months)


def erase_listeners(spark: SparkSession, root: str, user_ids: Sequence[str]) -> DataFrame:
    """Remove listeners from the stored lake, other rows staying as they are; rows each folder holds afterwards.

    ``users`` and ``songplays`` hold no row of them afterwards, nor does any file
    below ``root``. ``time`` stays: it says when songs were played, not by whom.
    """
    finish_rewrites(spark, root, SCHEMAS)
    theirs = F.col("user_id").isin(list(user_ids))
    remove_rows(spark, root, "songplays", theirs)
    path = f"{root.rstrip('/')}/last_plays"
    for name, df in (("last_plays", spark.read.parquet(path)), ("users", read_table(spark, root, "users"))):
        if not df.where(theirs).isEmpty():
            write_parquet(cut_lineage(df.where(~F.coalesce(theirs, F.lit(False)))), f"{root.rstrip('/')}/{name}")
    return folder_counts(spark, root)


def _row_counts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``rows`` of a lake folder, in parts to be summed."""
    folder = disk_folder(f"{root.rstrip('/')}/{name}")
    if folder and SPREAD.get(name) == "folders":
        return count_in_folders(spark, folder, LAYOUT[name]).where("rows > 0")
    return read_table(spark, root, name).select(F.lit(1).cast("long").alias("rows"))


def folder_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [_row_counts(spark, root, n).select(F.lit(n).alias("table_name"), "rows") for n in LAYOUT]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.sum("rows").alias("row_count"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Over views log_events and song_catalog.

_SONGS_CTE = """lake_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
           artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1)"""
_ARTISTS_CTE = """lake_artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name ASC NULLS LAST,
           artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
           artist_longitude ASC NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1)"""
_FACT_CTE = """lake_fact AS (
  SELECT CAST(make_timestamp(p.ts * 1000) AS DATE) AS start_time, p.userId AS user_id, p.level, s.song_id,
         s.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
         CAST(month(make_timestamp(p.ts * 1000)) AS INT) AS month,
         CAST(year(make_timestamp(p.ts * 1000)) AS INT) AS year
  FROM (SELECT * FROM log_events WHERE page = 'NextSong') p
  LEFT JOIN lake_songs s ON p.song = s.title AND p.length = s.duration)"""
_LAKE = f"WITH {_SONGS_CTE}, {_ARTISTS_CTE}, {_FACT_CTE}"

LAKE_SONGS_SQL = f"{_LAKE} SELECT * FROM lake_songs"
LAKE_ARTISTS_SQL = f"{_LAKE} SELECT * FROM lake_artists"
LAKE_USERS_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, log_file DESC, line_no DESC) AS rn
  FROM log_events WHERE page = 'NextSong') WHERE rn = 1
"""
LAKE_TIME_SQL = """
SELECT make_timestamp(ts * 1000) AS start_time, CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day,
       CAST(weekofyear(t) AS INT) AS week, CAST(month(t) AS INT) AS month, CAST(year(t) AS INT) AS year,
       strftime(t, '%a') AS weekday
FROM (SELECT DISTINCT ts, make_timestamp(ts * 1000) AS t FROM log_events WHERE page = 'NextSong')
"""
# The fact without its ids, whose values are free as long as they are unique.
LAKE_SONGPLAYS_WITHOUT_IDS_SQL = f"{_LAKE} SELECT * FROM lake_fact"
PLAYS_PER_USER_SQL = f"""{_LAKE}
SELECT user_id, COUNT(*) AS plays FROM lake_fact
WHERE start_time >= DATE '2018-11-01' AND start_time < DATE '2019-02-01' GROUP BY user_id"""
TOP_ARTISTS_SQL = f"""{_LAKE}
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, artist_id, name, plays FROM (
  SELECT f.artist_id, COUNT(*) AS plays FROM lake_fact f
  WHERE start_time >= DATE '2018-11-01' AND start_time < DATE '2019-02-01' AND artist_id IS NOT NULL
  GROUP BY f.artist_id ORDER BY plays DESC, artist_id LIMIT 10) t
LEFT JOIN lake_artists USING (artist_id)"""
SONG_RANKING_SQL = f"""{_LAKE}
SELECT song_id, CAST(rank() OVER (ORDER BY plays DESC) AS INT) AS rank, title, plays FROM (
  SELECT song_id, COUNT(*) AS plays FROM lake_fact WHERE song_id IS NOT NULL
  GROUP BY song_id ORDER BY plays DESC, song_id LIMIT 10) t
LEFT JOIN lake_songs USING (song_id)"""
PLAY_TRENDS_SQL = f"""{_LAKE}
SELECT CAST(date_trunc('week', start_time) AS DATE) AS period_start, artist_id AS group_value, COUNT(*) AS plays
FROM lake_fact GROUP BY 1, 2"""
ARTIST_ROYALTY_STATEMENT_SQL = f"""{_LAKE},
n AS (SELECT year, month, artist_id, COUNT(*) AS plays FROM lake_fact WHERE artist_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CAST(10000000 AS HUGEINT) * plays AS part, SUM(plays) OVER (PARTITION BY year, month) AS total FROM n),
w AS (SELECT *, part // total AS whole, part % total AS cut FROM s),
r AS (SELECT *, 10000000 - SUM(whole) OVER (PARTITION BY year, month) AS left_over,
             row_number() OVER (PARTITION BY year, month ORDER BY cut DESC, artist_id) AS place FROM w)
SELECT year, month, artist_id, name, plays,
       CAST((whole + CASE WHEN place <= left_over THEN 1 ELSE 0 END) / 100 AS DECIMAL(18,2)) AS amount
FROM r LEFT JOIN lake_artists USING (artist_id)"""
LAKE_ROW_COUNTS_SQL = f"""{_LAKE}
SELECT 'songs' AS table_name, COUNT(*) AS row_count FROM lake_songs
UNION ALL SELECT 'artists', COUNT(*) FROM lake_artists
UNION ALL SELECT 'users', COUNT(*) FROM ({LAKE_USERS_SQL}) u
UNION ALL SELECT 'time', COUNT(*) FROM ({LAKE_TIME_SQL}) t
UNION ALL SELECT 'songplays', COUNT(*) FROM lake_fact"""
