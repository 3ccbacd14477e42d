"""Runnable jobs: each reads the input tables below ``base_dir`` and returns a DataFrame.

Every job takes ``(spark, base_dir)`` plus keyword parameters with defaults,
reads the five input tables it needs (``<base_dir>/<table>.parquet``) with
declared schemas, and returns a lazy DataFrame. Jobs that write tables put
them in a fresh folder below the cluster's checkpoint folder
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesmith.plans import estimates, graphs, keyed, lake, listening, models, quality, reports
from tunesmith.plans import warehouse as wh
from tunesmith.session import cut_lineage, new_run_folder
from tunesmith.schemas import PLAY_EXTRACT_FIELDS
from tunesmith.sources import catalog, csv_events, json_fields, json_logs, tables
from tunesmith.sources.sinks import write_parquet


def _staged(spark: SparkSession, base_dir: str) -> wh.Staged:
    return wh.stage(tables.log_json_lines(spark, base_dir), tables.log_jsonpaths(spark, base_dir),
                    tables.song_catalog(spark, base_dir))


def _write_read(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    write_parquet(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def _place(spark: SparkSession, label: str, namespace: str | None, root: str | None) -> tuple[str, str]:
    """The namespace and folder to keep tables in: those named, or new ones for this run."""
    if namespace and not root and spark.catalog.databaseExists(namespace):
        root = spark.catalog.getDatabase(namespace).locationUri
    return namespace or f"{label}_{uuid.uuid4().hex[:10]}", root or new_run_folder(spark, label)


def _target(spark: SparkSession, label: str, namespace: str | None = None, root: str | None = None) -> wh.WarehouseTarget:
    return wh.WarehouseTarget(*_place(spark, label, namespace, root))


# ---------------------------------------------------------------- warehouse

def stage_log_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged log events; rejected lines are written apart."""
    staged = _staged(spark, base_dir)
    folder = new_run_folder(spark, "staging")
    _write_read(staged.rejected_lines, f"{folder}/rejected_log_lines")
    return _write_read(staged.events, f"{folder}/staging_events")


def malformed_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw log lines the staging load rejects, each with its reason."""
    staged = _staged(spark, base_dir)
    return _write_read(staged.rejected_lines, new_run_folder(spark, "rejected") + "/rejected_log_lines")


def stage_song_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged song records; rejected records are written apart."""
    staged = _staged(spark, base_dir)
    folder = new_run_folder(spark, "staging")
    _write_read(staged.rejected_songs, f"{folder}/rejected_songs")
    return _write_read(staged.songs, f"{folder}/staging_songs")


def warehouse_songplays(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staged(spark, base_dir)
    return _write_read(wh.songplays(s.events, s.songs), new_run_folder(spark, "wh") + "/songplays")


def warehouse_users(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staged(spark, base_dir)
    return _write_read(wh.users(s.events), new_run_folder(spark, "wh") + "/users")


def warehouse_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staged(spark, base_dir)
    return _write_read(wh.songs(s.songs), new_run_folder(spark, "wh") + "/songs")


def warehouse_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staged(spark, base_dir)
    return _write_read(wh.artists(s.songs), new_run_folder(spark, "wh") + "/artists")


def warehouse_time(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _staged(spark, base_dir)
    return _write_read(wh.time_table(s.events), new_run_folder(spark, "wh") + "/time")


def warehouse_etl(spark: SparkSession, base_dir: str, runs: int = 1, namespace: str | None = None,
                  root: str | None = None) -> DataFrame:
    """Reset, stage, build and write the warehouse; rows per table after the last run.

    Its tables are kept in ``namespace``, with files below ``root``. Reports and
    checks that are given the namespace read these tables.
    """
    target = _target(spark, "warehouse", namespace, root)
    counts = None
    for _ in range(runs):
        counts = wh.load(spark, _staged(spark, base_dir), target)
    return counts


def warehouse_load_files(spark: SparkSession, logs: str, songs: str, jsonpaths: str, namespace: str | None = None,
                         root: str | None = None) -> DataFrame:
    """The warehouse from folders of JSON log and song files and a JSON-paths file; rows per table."""
    staged = wh.stage(json_logs.read_log_lines(spark, logs), json_logs.read_jsonpaths_file(spark, jsonpaths),
                      catalog.read_song_files(spark, songs))
    return wh.load(spark, staged, _target(spark, "warehouse", namespace, root))


def keyed_load_files(spark: SparkSession, folder: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """The keyed tables from a folder of daily event CSV files; rows per table."""
    store, extract = _keyed_store(spark, namespace, root)
    return keyed.run_etl(spark, csv_events.read_event_csv_files(spark, folder), store, f"{extract}/play_extract_csv")


def warehouse_append(spark: SparkSession, base_dir: str, namespace: str, root: str | None = None) -> DataFrame:
    """Append the log lines of ``base_dir`` to the warehouse in ``namespace``; rows per table afterwards.

    A session that doesn't know the namespace needs its folder, ``root``.
    """
    if not root and not spark.catalog.databaseExists(namespace):
        raise ValueError(f"no warehouse {namespace} in this session; give the folder that it is stored in")
    return wh.append(spark, _staged(spark, base_dir), _target(spark, "warehouse", namespace, root))


def warehouse_append_batch(spark: SparkSession, base_dir: str, cut: str | None = None) -> DataFrame:
    """Load lines of files before ``cut``, then append the rest without reset."""
    lines = tables.log_json_lines(spark, base_dir)
    if cut is None:
        cut = middle_value(lines, "log_file")
    paths = tables.log_jsonpaths(spark, base_dir)
    catalog = tables.song_catalog(spark, base_dir)
    target = _target(spark, "warehouse")
    before = lines.where(F.col("log_file") < F.lit(cut))
    after = lines.where(F.col("log_file") >= F.lit(cut))
    wh.load(spark, wh.stage(before, paths, catalog), target)
    return wh.append(spark, wh.stage(after, paths, catalog), target)


def named_warehouse_reports(spark: SparkSession, base_dir: str, warehouse: str | None = None, root: str | None = None,
                            cut: str = "log-json/2018/12/") -> DataFrame:
    """Drop a named warehouse, fill it with the log files before ``cut``, add the others, and report on it.

    The four steps find each other's tables through the files below ``root``
    only, as runs in separate sessions do.
    """
    target = _target(spark, "warehouse", warehouse, root)
    lines = tables.log_json_lines(spark, base_dir)
    wh.drop(spark, target)
    for batch in (lines.where(F.col("log_file") < F.lit(cut)), lines.where(F.col("log_file") >= F.lit(cut))):
        wh.append(spark, wh.stage(batch, tables.log_jsonpaths(spark, base_dir), tables.song_catalog(spark, base_dir)), target)
        wh.detach(spark, target)
    return warehouse_reports(spark, target.namespace, target.location)


def warehouse_reports(spark: SparkSession, namespace: str, root: str | None = None, k: int = 5) -> DataFrame:
    """Top listeners and busiest hours of a stored warehouse, whichever session stored it."""
    target = _target(spark, "warehouse", namespace, root)
    wh.attach(spark, target)
    return wh.sample_reports({s.name: spark.table(target.name(s.name)) for s in wh.STAR_TABLES}, k)


def middle_value(df: DataFrame, column: str) -> str:
    """The middle distinct value of a text column in byte order (a default split point)."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    n = distinct.count()
    if n == 0:
        return ""
    return distinct.orderBy(column).offset(n // 2).limit(1).first()[0]


def _star(spark: SparkSession, base_dir: str, namespace: str | None) -> dict[str, DataFrame]:
    """The star's tables: those stored in ``namespace``, else built from the input when they are read."""
    if namespace:
        return {s.name: spark.table(f"`{namespace}`.`{s.name}`") for s in wh.STAR_TABLES}
    return wh.build_star(_staged(spark, base_dir)).tables()


def top_listeners(spark: SparkSession, base_dir: str, k: int = 5, namespace: str | None = None) -> DataFrame:
    if namespace:
        star = _star(spark, base_dir, namespace)
        return wh.top_listeners(wh.rows_per_user(star["songplays"]), star["users"], k)
    s = _staged(spark, base_dir)
    return wh.top_listeners(wh.songplays_per_user(s.events, s.songs), wh.users(s.events), k)


def busiest_hours(spark: SparkSession, base_dir: str, k: int = 5, namespace: str | None = None) -> DataFrame:
    return wh.busiest_hours(_star(spark, base_dir, namespace)["time"], k)


def matched_songplays(spark: SparkSession, base_dir: str, n: int = 5, namespace: str | None = None) -> DataFrame:
    return wh.matched_songplays(_star(spark, base_dir, namespace)["songplays"], n)


def table_preview(spark: SparkSession, base_dir: str, n: int = 5, namespace: str | None = None) -> DataFrame:
    return wh.table_preview(_star(spark, base_dir, namespace), n)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.not_null_report(_staged(spark, base_dir))


def check_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    return wh.width_report(_staged(spark, base_dir))


def _written_star(spark: SparkSession, base_dir: str, namespace: str | None) -> dict[str, DataFrame]:
    """The star's tables in ``namespace``, else from a load of their own."""
    if not namespace:
        target = _target(spark, "warehouse")
        wh.load(spark, _staged(spark, base_dir), target)
        namespace = target.namespace
    return _star(spark, base_dir, namespace)


def check_primary_keys(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    return wh.primary_key_report(_written_star(spark, base_dir, namespace))


def check_foreign_keys(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    return wh.foreign_key_report(_written_star(spark, base_dir, namespace))


DEFAULT_START = dt.date(2018, 11, 1)
DEFAULT_END = dt.date(2019, 2, 1)


# ---------------------------------------------------------------- lake

def _lake_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.log_events(spark, base_dir), tables.song_catalog(spark, base_dir)


def _lake_one(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = new_run_folder(spark, "lake")
    lake.write_table(df, root, name)
    return lake.read_table(spark, root, name)


def lake_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_one(spark, lake.songs(tables.song_catalog(spark, base_dir)), "songs")


def lake_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_one(spark, lake.artists(tables.song_catalog(spark, base_dir)), "artists")


def lake_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_one(spark, lake.users(tables.log_events(spark, base_dir)), "users")


def lake_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake_one(spark, lake.time(tables.log_events(spark, base_dir)), "time")


def lake_songplays(spark: SparkSession, base_dir: str) -> DataFrame:
    log, catalog = _lake_inputs(spark, base_dir)
    return _lake_one(spark, lake.songplay_rows(log, lake.songs(catalog)), "songplays")


def lake_etl(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build and overwrite the five lake folders below ``root`` (a fresh folder by default)."""
    log, catalog = _lake_inputs(spark, base_dir)
    return lake.run(spark, log, catalog, root or new_run_folder(spark, "lake"))


def _before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumnRenamed("row_count", "rows_before").join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def lake_incremental_load(spark: SparkSession, base_dir: str, root: str | None = None,
                          cut: str = "log-data/2018/12/") -> DataFrame:
    """Build the lake from the log files before ``cut``, then add the others; rows per folder after either load."""
    log, catalog = _lake_inputs(spark, base_dir)
    root = root or new_run_folder(spark, "lake")
    before = cut_lineage(lake.run(spark, log.where(F.col("log_file") < F.lit(cut)), catalog, root))
    return _before_and_after(before, lake.add_files(spark, log.where(F.col("log_file") >= F.lit(cut)), catalog, root))


def lake_erase_listeners(spark: SparkSession, base_dir: str, root: str | None = None,
                         user_ids: list[str] | None = None) -> DataFrame:
    """Build the lake, then erase listeners from it, by default the one with most plays; rows per folder before and after."""
    root = root or new_run_folder(spark, "lake")
    before = cut_lineage(lake_etl(spark, base_dir, root))
    if user_ids is None:
        plays = lake.read_table(spark, root, "songplays").where("user_id != ''").groupBy("user_id").count()
        user_ids = [r["user_id"] for r in plays.orderBy(F.col("count").desc(), "user_id").limit(1).collect()]
    return _before_and_after(before, lake.erase_listeners(spark, root, user_ids))


def lake_add_songs(spark: SparkSession, base_dir: str, root: str | None = None, cut: str = "SOI") -> DataFrame:
    """Build the lake from the songs with ids before ``cut``, then add the others; facts per month after either load."""
    log, catalog = _lake_inputs(spark, base_dir)
    root = root or new_run_folder(spark, "lake")
    count = lambda when: lake.read_table(spark, root, "songplays").groupBy("year", "month").agg(
        F.count(F.lit(1)).alias(f"rows_{when}"), F.count(F.when(F.col("song_id").isNull(), 1)).alias(f"unmatched_{when}"))
    lake.run(spark, log, catalog.where(F.col("song_id") < F.lit(cut)), root)
    before = cut_lineage(count("before"))
    lake.add_songs(spark, log, catalog.where(F.col("song_id") >= F.lit(cut)), root)
    return before.join(count("after"), ["year", "month"])


def _lake_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    log, catalog = _lake_inputs(spark, base_dir)
    return lake.songplays(log, lake.songs(catalog))


# ---------------------------------------------------------------- keyed tables

def _keyed_store(spark: SparkSession, namespace: str | None = None, root: str | None = None) -> tuple[keyed.KeyedStore, str]:
    store = keyed.KeyedStore(*_place(spark, "keyed", namespace, root))
    return store, store.location


def _lookup(spark: SparkSession, extract: DataFrame, table: keyed.KeyedTable, namespace: str | None) -> DataFrame:
    """A keyed table: that stored in ``namespace``, else a new one loaded from ``extract``."""
    store, _ = _keyed_store(spark, namespace)
    if not namespace:
        keyed.load(spark, extract, store, (table,))
    return keyed.stored(spark, store, table)


def csv_event_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_events.csv_event_scan(tables.csv_event_rows(spark, base_dir))


def play_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return csv_events.play_extract(tables.csv_event_rows(spark, base_dir))


def play_extract_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    extract = csv_events.play_extract(tables.csv_event_rows(spark, base_dir))
    path = new_run_folder(spark, "extract") + "/play_extract_csv"
    csv_events.write_quoted_csv(extract.select(*PLAY_EXTRACT_FIELDS), path)
    return csv_events.read_quoted_csv(spark, path)


def play_extract_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    extract = csv_events.play_extract(tables.csv_event_rows(spark, base_dir))
    return extract.agg(F.count(F.lit(1)).alias("rows")).select("rows", (F.col("rows") + 1).alias("lines"))


def _keyed_table(spark: SparkSession, base_dir: str, table: keyed.KeyedTable) -> DataFrame:
    store, _ = _keyed_store(spark)
    extract = csv_events.play_extract(tables.csv_event_rows(spark, base_dir))
    keyed.load(spark, extract, store, (table,))
    return keyed.view(keyed.stored(spark, store, table), table)


def songs_per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return _keyed_table(spark, base_dir, keyed.SONGS_PER_SESSION)


def songs_per_user_per_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return _keyed_table(spark, base_dir, keyed.SONGS_PER_USER_PER_SESSION)


def songs_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return _keyed_table(spark, base_dir, keyed.SONGS_PER_USER)


def keyed_etl(spark: SparkSession, base_dir: str, namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Write the play extract and load the keyed tables; rows per table afterwards.

    The tables are kept in ``namespace``, with files below ``root``. If they
    exist, the input's rows are merged in. Lookups that are given the namespace
    read these tables.
    """
    store, folder = _keyed_store(spark, namespace, root)
    return keyed.run_etl(spark, tables.csv_event_rows(spark, base_dir), store, f"{folder}/play_extract_csv")


def keyed_incremental_load(spark: SparkSession, base_dir: str, cut: str | None = None,
                           repeat_second: bool = True) -> DataFrame:
    """Load files before ``cut``, then upsert the rest (twice by default, which changes nothing)."""
    rows = tables.csv_event_rows(spark, base_dir)
    if cut is None:
        cut = middle_value(rows, "file_name")
    store, folder = _keyed_store(spark)
    keyed.run_etl(spark, rows.where(F.col("file_name") < F.lit(cut)), store, f"{folder}/extract_1")
    second = csv_events.play_extract(rows.where(F.col("file_name") >= F.lit(cut)))
    for _ in range(2 if repeat_second else 1):
        keyed.load(spark, second, store)
    return keyed.row_counts(spark, store)


LISTENERS_PER_LOCATION = keyed.declare("listeners_per_location", {
    "location": ("location", "text"), "user_id": ("userId", "int"), "first_name": ("firstName", "text"),
    "last_name": ("lastName", "text"), "gender": ("gender", "text"), "level": ("level", "text")},
    partition_key=["location"], clustering_key=["user_id"])


def keyed_table_from_declaration(spark: SparkSession, base_dir: str, table: keyed.KeyedTable = LISTENERS_PER_LOCATION,
                                 namespace: str | None = None, root: str | None = None) -> DataFrame:
    """Load a declared keyed table from every play, keep it, and read it back by name."""
    store, _ = _keyed_store(spark, namespace, root)
    keyed.load(spark, csv_events.play_extract(tables.csv_event_rows(spark, base_dir)), store, (table,))
    return keyed.stored(spark, store, table.name)


def _first_play_key(extract: DataFrame, cols: list[str]) -> list:
    """Key values of the first extract row in input order (a default lookup that exists)."""
    row = extract.orderBy("file_name", "line_no").select(*cols).first()
    return [None] * len(cols) if row is None else list(row)


def song_at_session_item(spark: SparkSession, base_dir: str, session_id: int | None = None,
                         item: int | None = None, namespace: str | None = None) -> DataFrame:
    extract = csv_events.play_extract(tables.csv_event_rows(spark, base_dir))
    if session_id is None or item is None:
        s, i = _first_play_key(extract, ["sessionId", "itemInSession"])
        session_id, item = int(s), int(i)
    return keyed.song_at_session_item(_lookup(spark, extract, keyed.SONGS_PER_SESSION, namespace), session_id, item)


def user_session_playlist(spark: SparkSession, base_dir: str, user_id: int | None = None,
                          session_id: int | None = None, namespace: str | None = None) -> DataFrame:
    extract = csv_events.play_extract(tables.csv_event_rows(spark, base_dir))
    if user_id is None or session_id is None:
        u, s = _first_play_key(extract, ["userId", "sessionId"])
        user_id, session_id = int(u), int(s)
    return keyed.user_session_playlist(_lookup(spark, extract, keyed.SONGS_PER_USER_PER_SESSION, namespace),
                                       user_id, session_id)


def song_listeners(spark: SparkSession, base_dir: str, title: str | None = None,
                   namespace: str | None = None) -> DataFrame:
    extract = csv_events.play_extract(tables.csv_event_rows(spark, base_dir))
    if title is None:
        (title,) = _first_play_key(extract, ["song"])
    return keyed.song_listeners(_lookup(spark, extract, keyed.SONGS_PER_USER, namespace), title)


# ---------------------------------------------------------------- analyses on the lake fact

def plays_per_user(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START,
                   end: dt.date = DEFAULT_END) -> DataFrame:
    return reports.plays_per_user(_lake_fact(spark, base_dir), start, end)


def top_artists(spark: SparkSession, base_dir: str, start: dt.date = DEFAULT_START,
                end: dt.date = DEFAULT_END, k: int = 10) -> DataFrame:
    log, catalog = _lake_inputs(spark, base_dir)
    return reports.top_artists(lake.songplays(log, lake.songs(catalog)), lake.artists(catalog), start, end, k)


def song_ranking(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    log, catalog = _lake_inputs(spark, base_dir)
    songs = lake.songs(catalog)
    return reports.song_ranking(lake.songplays(log, songs), songs, k)


def play_trends(spark: SparkSession, base_dir: str, period: str = "week", by: str = "artist_id") -> DataFrame:
    return reports.play_trends(_lake_fact(spark, base_dir), period, by)


def artist_royalty_statement(spark: SparkSession, base_dir: str, pool: str = "100000.00") -> DataFrame:
    log, catalog = _lake_inputs(spark, base_dir)
    return reports.artist_royalty_statement(lake.songplays(log, lake.songs(catalog)), lake.artists(catalog), pool)


# ---------------------------------------------------------------- listening behaviour

def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.log_events(spark, base_dir)


def daily_active_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.daily_active_listeners(_log(spark, base_dir))


def hourly_plays_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.hourly_plays_by_level(_log(spark, base_dir))


def listener_state_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.listener_state_plays(_log(spark, base_dir))


def user_agent_platforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.user_agent_platforms(_log(spark, base_dir))


def top_songs_per_user(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return listening.top_songs_per_user(_log(spark, base_dir), k)


def repeat_plays_in_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.repeat_plays_in_session(_log(spark, base_dir))


def listening_time_per_user_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.listening_time_per_user_day(_log(spark, base_dir))


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.session_summary(_log(spark, base_dir))


def sessionize_by_gap(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    return listening.sessionize_by_gap(_log(spark, base_dir), gap_minutes)


def user_level_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.user_level_history(_log(spark, base_dir))


def weekly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.weekly_cohort_retention(_log(spark, base_dir))


def upgrade_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.upgrade_conversion(_log(spark, base_dir))


# ---------------------------------------------------------------- data quality

def duplicate_log_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_log_rows(_log(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_arrivals(_log(spark, base_dir))


def page_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.page_status_counts(_log(spark, base_dir))


def session_item_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.session_item_gaps(_log(spark, base_dir))


def unmatched_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unmatched_plays(_log(spark, base_dir), tables.song_catalog(spark, base_dir))


def near_catalog_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.near_catalog_matches(_log(spark, base_dir), tables.song_catalog(spark, base_dir))


def weekly_song_chart(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return listening.weekly_song_chart(_log(spark, base_dir), k)


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.dashboard_cube(_log(spark, base_dir))


def peak_concurrent_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    return listening.peak_concurrent_plays(_log(spark, base_dir))


def log_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return json_fields.schema_drift(tables.log_json_lines(spark, base_dir),
                                    json_logs.jsonpaths_list(tables.log_jsonpaths(spark, base_dir)))


def catalog_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.catalog_conflicts(tables.song_catalog(spark, base_dir))


def artist_join_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.artist_join_fanout(_log(spark, base_dir), tables.song_catalog(spark, base_dir))


# ---------------------------------------------------------------- graphs

def song_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.song_transition_counts(_log(spark, base_dir))


def artist_transition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.artist_transition_rank(_log(spark, base_dir))


def artist_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graphs.artist_components(_log(spark, base_dir))


# ---------------------------------------------------------------- estimates and samples

def approx_listeners_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_listeners_per_artist(_log(spark, base_dir))


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimates.approx_session_length_quantiles(_log(spark, base_dir))


def approx_top_songs(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return estimates.approx_top_songs(_log(spark, base_dir), k)


def stratified_play_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    return estimates.stratified_play_sample(_log(spark, base_dir), fraction, seed)


# ---------------------------------------------------------------- models of listeners

def listener_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    return models.listener_segments(_log(spark, base_dir), k)


def upgrade_propensity(spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    return models.upgrade_propensity(_log(spark, base_dir), cutoff)


def song_recommendations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return models.song_recommendations(_log(spark, base_dir), n)
