"""Structured Streaming versions of the incremental jobs.

Sources are folders where whole files land (Parquet files of parsed log rows,
or of CSV rows). Every micro-batch holds whole files, so copies of a log line
(same file and line) fall in the same batch and are removed there, without
keeping state for every line ever seen.

A job may stop at any point. The checkpoint then names the batch that wasn't
finished, with the same files, and the next run handles it again. Each batch
writes to places of its own and replaces what it left there before:

* aggregations write the batch's partial aggregate to ``batch_id=<id>``; the
  result reads all partials and combines them;
* the lake fact has a folder for each batch below its year and month;
* the keyed table's batches are kept as rows and merged into it once per run,
  by input position (file, line), so merging one again changes nothing.

Late rows are never dropped: no watermark bounds what a batch may update.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunesmith.functions.calendar import epoch_ms_to_timestamp
from tunesmith.operators.dedup import last_write_wins
from tunesmith.operators.ids import dense_ids_in_place
from tunesmith.plans import keyed, lake
from tunesmith.plans.events import COPY_KEYS, is_listener, is_play
from tunesmith.session import cut_lineage
from tunesmith.schemas import CSV_EVENT_ROWS, LOG_EVENTS
from tunesmith.sources.csv_events import play_extract

HOUR_MS = 3_600_000
FIVE_MIN_MS = 300_000
BATCH_ID_SHIFT = 40


def log_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """Parsed log rows as a stream of the files landing in ``folder``."""
    return spark.readStream.schema(LOG_EVENTS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def csv_row_stream(spark: SparkSession, folder: str, files_per_batch: int = 8) -> DataFrame:
    """CSV event rows as a stream of the files landing in ``folder``."""
    return spark.readStream.schema(CSV_EVENT_ROWS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything that has landed, then stop; progress is kept in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handle_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- windowed counts

def hourly_play_partials(batch: DataFrame) -> DataFrame:
    """Plays per (hour window, listener or null) within one batch."""
    p = batch.where(is_play()).dropDuplicates(COPY_KEYS)
    return p.groupBy((F.floor(F.col("ts") / HOUR_MS) * HOUR_MS).alias("window_ms"),
                     F.when(is_listener(), F.col("userId")).alias("listener")) \
        .agg(F.count(F.lit(1)).alias("n"))


def hourly_play_counts(partials: DataFrame) -> DataFrame:
    """Plays and distinct listeners per clock hour from all batches' partials."""
    return partials.groupBy("window_ms").agg(F.sum("n").alias("plays"),
                                             F.count_distinct("listener").alias("listeners")) \
        .select(epoch_ms_to_timestamp("window_ms").alias("window_start"), "plays", "listeners")


def active_listener_partials(batch: DataFrame) -> DataFrame:
    """Listener events per (10-minute window starting every 5 minutes, listener) within a batch."""
    e = batch.where(is_listener()).dropDuplicates(COPY_KEYS)
    latest = F.floor(F.col("ts") / FIVE_MIN_MS) * FIVE_MIN_MS
    starts = F.array(latest, latest - FIVE_MIN_MS)
    return e.select(F.explode(starts).alias("window_ms"), F.col("userId").alias("listener")) \
        .groupBy("window_ms", "listener").agg(F.count(F.lit(1)).alias("n"))


def active_listeners(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_ms").agg(F.count_distinct("listener").alias("listeners"),
                                             F.sum("n").alias("events")) \
        .select(epoch_ms_to_timestamp("window_ms").alias("window_start"), "listeners", "events")


def aggregate_stream(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                     state_folder: str, checkpoint: str) -> None:
    """Write each batch's partial aggregate under ``batch_id=<id>``, replacing a replayed batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{state_folder}/batch_id={batch_id}")

    run_until_caught_up(stream, handle, checkpoint)


def read_partials(spark: SparkSession, state_folder: str) -> DataFrame:
    return spark.read.parquet(state_folder)


# ---------------------------------------------------------------- lake fact

def append_lake_songplays(stream: DataFrame, songs_table: DataFrame, out: str, checkpoint: str) -> None:
    """Add the lake fact rows of each batch to ``out``, by year, month and batch.

    Ids are ``batch_id << 40`` plus a dense number within the batch, so they
    stay unique across batches and restarts.
    """
    songs = cut_lineage(songs_table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = lake.songplay_rows(batch, songs)
        numbered = dense_ids_in_place(rows, "songplay_id", batch_id << BATCH_ID_SHIFT)
        numbered.select(*lake.LAKE_SONGPLAYS.names, F.lit(batch_id).alias("batch")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("year", "month", "batch").parquet(out)

    run_until_caught_up(stream, handle, checkpoint)


# ---------------------------------------------------------------- keyed table

def upsert_keyed(stream: DataFrame, store: keyed.KeyedStore, table: keyed.KeyedTable, checkpoint: str) -> None:
    """Upsert the stream's CSV rows into a keyed table (last row per key in file, line order)."""
    spark = stream.sparkSession
    batches = f"{store.location.rstrip('/')}/{table.name}/batches"

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed.keyed_rows(play_extract(batch), table).write.mode("overwrite").parquet(f"{batches}/batch_id={batch_id}")

    run_until_caught_up(stream, handle, checkpoint)
    merge_batches(spark, batches, store, table)


def merge_batches(spark: SparkSession, batches: str, store: keyed.KeyedStore, table: keyed.KeyedTable) -> None:
    """Merge the stored batches that the keyed table doesn't have yet; it keeps the last one's number."""
    entry = store.entry(spark, table.name)
    done = -1 if entry is None or entry["position"] is None else entry["position"]
    new = spark.read.parquet(batches).where(F.col("batch_id") > done)
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        keyed.upsert(spark, last_write_wins(new, table.primary_key, keyed.ORDER, table.values), store, table, last)


# Reference SQL (DuckDB dialect) of the final results, over the view log_events.
HOURLY_PLAY_COUNTS_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start, COUNT(*) AS plays,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM (SELECT DISTINCT ON (log_file, line_no) * FROM log_events) e WHERE page = 'NextSong' GROUP BY 1
"""
ACTIVE_LISTENERS_SQL = """
WITH e AS (SELECT * FROM (SELECT DISTINCT ON (log_file, line_no) * FROM log_events) x
           WHERE userId IS NOT NULL AND userId <> ''),
w AS (SELECT (ts // 300000) * 300000 AS w, userId FROM e
      UNION ALL SELECT (ts // 300000) * 300000 - 300000, userId FROM e)
SELECT make_timestamp(w * 1000) AS window_start, COUNT(DISTINCT userId) AS listeners, COUNT(*) AS events
FROM w GROUP BY w
"""
