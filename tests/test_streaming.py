"""Streaming jobs over files landed in two waves, restarted in between, against batch answers."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_dir
from tunesmith.plans import keyed, lake
from tunesmith.plans.events import plays
from tunesmith.sources import definitions, tables
from tunesmith.sources.csv_events import play_extract
from tunesmith.streaming import jobs as streams


def _land(rows, file_col, folder, names):
    rows.where(F.col(file_col).isin(names)).repartition(4, file_col).write.mode("append").parquet(folder)


def _waves(rows, file_col):
    names = sorted(r[0] for r in rows.select(file_col).distinct().collect())
    return names[: len(names) // 2], names[len(names) // 2:]


def test_hourly_counts_survive_a_restart(spark, scratch):
    log = tables.log_events(spark, data_dir("sf0.001"))
    first, second = _waves(log, "log_file")
    for wave in (first, second):
        _land(log, "log_file", f"{scratch}/landing", wave)
        streams.aggregate_stream(streams.log_stream(spark, f"{scratch}/landing", files_per_batch=2),
                                 streams.hourly_play_partials, f"{scratch}/partials", f"{scratch}/checkpoint")
    got = streams.hourly_play_counts(streams.read_partials(spark, f"{scratch}/partials"))
    p = plays(log, ["ts", "userId"])
    want = p.groupBy((F.floor(F.col("ts") / 3_600_000) * 3_600_000).alias("w")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners")) \
        .select(F.timestamp_millis("w").alias("window_start"), "plays", "listeners")
    assert_same_rows(got.collect(), want.collect())


def test_replayed_batch_does_not_double_count(spark, scratch):
    log = tables.log_events(spark, data_dir("sf0.001"))
    log.write.parquet(f"{scratch}/landing")
    batch = spark.read.parquet(f"{scratch}/landing")
    for _ in range(2):
        streams.hourly_play_partials(batch).write.mode("overwrite").parquet(f"{scratch}/partials/batch_id=0")
    got = streams.hourly_play_counts(streams.read_partials(spark, f"{scratch}/partials"))
    assert got.agg(F.sum("plays")).first()[0] == plays(log, ["ts"]).count()


def test_lake_fact_stream_equals_batch_fact(spark, scratch):
    base = data_dir("sf0.001")
    log, catalog = tables.log_events(spark, base), tables.song_catalog(spark, base)
    songs = lake.songs(catalog)
    for wave in _waves(log, "log_file"):
        _land(log, "log_file", f"{scratch}/landing", wave)
        streams.append_lake_songplays(streams.log_stream(spark, f"{scratch}/landing", files_per_batch=2), songs,
                                      f"{scratch}/songplays", f"{scratch}/checkpoint")
    got = lake.read_table(spark, scratch, "songplays")
    assert got.select("songplay_id").distinct().count() == got.count()
    assert_same_rows(got.drop("songplay_id").collect(), lake.songplays(log, songs).drop("songplay_id").collect())


def test_keyed_upsert_stream_equals_one_load(spark, scratch):
    rows = tables.csv_event_rows(spark, data_dir("sf0.001"))
    store = keyed.KeyedStore("stream_keyed_test", f"{scratch}/tables")
    for wave in reversed(_waves(rows, "file_name")):  # later files land first; input order still decides
        _land(rows, "file_name", f"{scratch}/landing", wave)
        streams.upsert_keyed(streams.csv_row_stream(spark, f"{scratch}/landing", files_per_batch=2), store,
                             keyed.SONGS_PER_SESSION, f"{scratch}/checkpoint")
    got = keyed.view(keyed.stored(spark, store, keyed.SONGS_PER_SESSION), keyed.SONGS_PER_SESSION)
    want = keyed.view(keyed.keyed_rows(play_extract(rows), keyed.SONGS_PER_SESSION), keyed.SONGS_PER_SESSION)
    assert_same_rows(got.collect(), want.collect())


class Stopped(Exception):
    pass


def test_lake_fact_stream_finishes_a_batch_that_was_half_written(spark, scratch, monkeypatch):
    base = data_dir("sf0.001")
    log, songs = tables.log_events(spark, base), lake.songs(tables.song_catalog(spark, base))
    _land(log, "log_file", f"{scratch}/landing", _waves(log, "log_file")[0] + _waves(log, "log_file")[1])
    stream = lambda: streams.log_stream(spark, f"{scratch}/landing", files_per_batch=2)
    rows = lake.songplay_rows
    # The first try writes only half of its rows, then the job stops.
    run = streams.run_until_caught_up

    def half(source, handle, checkpoint):
        def stop_after_half(batch, batch_id):
            monkeypatch.setattr(lake, "songplay_rows", lambda *a: rows(*a).where("line_no % 2 = 0"))
            handle(batch, batch_id)
            raise Stopped()
        run(source, stop_after_half, checkpoint)

    monkeypatch.setattr(streams, "run_until_caught_up", half)
    with pytest.raises(Exception):
        streams.append_lake_songplays(stream(), songs, f"{scratch}/songplays", f"{scratch}/checkpoint")
    monkeypatch.undo()
    assert 0 < lake.read_table(spark, scratch, "songplays").count()
    streams.append_lake_songplays(stream(), songs, f"{scratch}/songplays", f"{scratch}/checkpoint")
    got = lake.read_table(spark, scratch, "songplays")
    assert got.select("songplay_id").distinct().count() == got.count()
    assert_same_rows(got.drop("songplay_id").collect(), lake.songplays(log, songs).drop("songplay_id").collect())


def test_keyed_table_survives_a_stop_before_and_after_its_new_version(spark, scratch, monkeypatch):
    rows = tables.csv_event_rows(spark, data_dir("sf0.001"))
    store, table = keyed.KeyedStore("stream_stop_test", f"{scratch}/tables"), keyed.SONGS_PER_SESSION
    upsert = lambda: streams.upsert_keyed(streams.csv_row_stream(spark, f"{scratch}/landing", files_per_batch=2), store,
                                          table, f"{scratch}/checkpoint")
    first, second = _waves(rows, "file_name")
    _land(rows, "file_name", f"{scratch}/landing", first)
    upsert()
    before = keyed.stored(spark, store, table).count()
    _land(rows, "file_name", f"{scratch}/landing", second)
    record = definitions.record

    for recorded in (False, True):
        def stopped(*args, **kwargs):
            if recorded:
                record(*args, **kwargs)
            raise Stopped()

        monkeypatch.setattr(definitions, "record", stopped)
        with pytest.raises(Stopped):
            upsert()
        monkeypatch.undo()
        assert keyed.stored(spark, store, table).count() >= before
    upsert()
    want = keyed.view(keyed.keyed_rows(play_extract(rows), table), table)
    assert_same_rows(keyed.view(keyed.stored(spark, store, table), table).collect(), want.collect())
