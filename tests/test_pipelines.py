"""Whole pipelines: rerun safety, appends, layouts, and plan shape."""

import glob

from pyspark.sql import functions as F

from tests.support import data_dir
from tunesmith import jobs
from tunesmith.plans import lake
from tunesmith.plans import warehouse as wh
from tunesmith.sources import tables


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_warehouse_load_twice_gives_the_same_tables(spark):
    once = _counts(jobs.warehouse_etl(spark, data_dir("sf0.001")))
    twice = _counts(jobs.warehouse_etl(spark, data_dir("sf0.001"), runs=2))
    assert once == twice and set(once) == {t.name for t in wh.WAREHOUSE_TABLES}


def test_append_batch_continues_dense_ids(spark):
    base = data_dir("sf0.001")
    full = _counts(jobs.warehouse_etl(spark, base))
    appended = _counts(jobs.warehouse_append_batch(spark, base))
    for name in ("staging_events", "staging_songs", "songplays", "songs", "artists", "time"):
        assert appended[name] == full[name], name
    assert appended["users"] >= full["users"]


def test_append_batch_ids_unique_without_gaps(spark, scratch):
    base = data_dir("sf0.001")
    lines = tables.log_json_lines(spark, base)
    cut = jobs.middle_value(lines, "log_file")
    target = wh.WarehouseTarget("wh_append_test", scratch)
    paths, catalog = tables.log_jsonpaths(spark, base), tables.song_catalog(spark, base)
    wh.load(spark, wh.stage(lines.where(F.col("log_file") < cut), paths, catalog), target)
    wh.append(spark, wh.stage(lines.where(F.col("log_file") >= cut), paths, catalog), target)
    ids = [r.songplay_id for r in spark.table(target.name("songplays")).select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_lake_folders_are_partitioned_and_rerun_replaces_stale_output(spark, scratch):
    base = data_dir("sf0.001")
    log, catalog = tables.log_events(spark, base), tables.song_catalog(spark, base)
    stale = lake.time(log).withColumn("year", F.lit(1999))
    lake.write_table(stale, scratch, "time")
    counts = _counts(lake.run(spark, log, catalog, scratch))
    assert not glob.glob(f"{scratch}/time/year=1999")
    assert glob.glob(f"{scratch}/songs/year=*/artist_id=*")
    assert glob.glob(f"{scratch}/songplays/year=*/month=*")
    assert not glob.glob(f"{scratch}/users/*=*")
    again = _counts(lake.run(spark, log, catalog, scratch))
    assert counts == again
    assert counts["songplays"] == log.where("page = 'NextSong'").join(
        lake.songs(catalog), (F.col("song") == F.col("title")) & (F.col("length") == F.col("duration")), "left").count()


def test_period_filter_prunes_lake_partitions(spark, scratch):
    from tunesmith.plans import reports
    import datetime as dt
    base = data_dir("sf0.001")
    lake.run(spark, tables.log_events(spark, base), tables.song_catalog(spark, base), scratch)
    fact = lake.read_table(spark, scratch, "songplays")
    q = reports.plays_per_user(fact, dt.date(2018, 12, 1), dt.date(2019, 1, 1))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1][:400]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_analysis_plans_stay_in_the_jvm_and_prune_columns(spark):
    base = data_dir("sf0.001")
    for job in (jobs.daily_active_listeners, jobs.session_summary, jobs.sessionize_by_gap,
                jobs.top_listeners, jobs.lake_songplays, jobs.unmatched_plays):
        plan = _plan(job(spark, base))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
    plan = _plan(jobs.daily_active_listeners(spark, base))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "artist" not in schema and "userAgent" not in schema
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def test_top_k_per_listener_limits_before_the_shuffle(spark):
    plan = _plan(jobs.top_songs_per_user(spark, data_dir("sf0.001")))
    lowest_limit = plan.rfind("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2
    assert "Exchange hashpartitioning(userId" in plan[:lowest_limit]


def test_survivor_choice_is_a_map_side_aggregation(spark):
    catalog = tables.song_catalog(spark, data_dir("sf0.001"))
    plan = _plan(lake.songs(catalog))
    assert "partial_min" in plan and "Window" not in plan


def test_a_named_warehouse_is_loaded_appended_to_queried_and_reset(spark, scratch):
    base = data_dir("sf0.001")
    kept = {"namespace": "kept_warehouse", "root": scratch}
    first = _counts(jobs.warehouse_append(spark, base, **kept))  # creates the tables
    assert first == _counts(jobs.warehouse_etl(spark, base, **kept))
    for job in (jobs.top_listeners, jobs.busiest_hours, jobs.matched_songplays, jobs.check_primary_keys):
        assert sorted(job(spark, base, namespace="kept_warehouse").collect()) == sorted(job(spark, base).collect()), job.__name__
    twice = _counts(jobs.warehouse_append(spark, base, "kept_warehouse"))
    assert twice["songplays"] == 2 * first["songplays"] and twice["songs"] == first["songs"]
    rejected = spark.table("kept_warehouse.rejected_log_lines").count()
    assert _counts(jobs.warehouse_etl(spark, base, **kept)) == first
    assert spark.table("kept_warehouse.rejected_log_lines").count() * 2 == rejected


def test_named_keyed_tables_are_merged_into_and_looked_up(spark, scratch):
    base = data_dir("sf0.001")
    first = _counts(jobs.keyed_etl(spark, base, namespace="kept_tables", root=scratch))
    assert _counts(jobs.keyed_etl(spark, base, namespace="kept_tables")) == first
    for job in (jobs.song_at_session_item, jobs.user_session_playlist, jobs.song_listeners):
        assert job(spark, base, namespace="kept_tables").collect() == job(spark, base).collect()


def test_a_hot_key_is_written_by_several_tasks_and_an_append_adds_few_files(spark, scratch):
    from tunesmith.sources import sinks

    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Half of the rows have no key.
        rows = spark.range(400_000).selectExpr("if(id % 2 = 0, null, id) AS key", "uuid() AS value")
        sinks.create_namespace(spark, "hot_keys", scratch)
        sinks.save_table(rows.repartition(16), "hot_keys", "t", f"{scratch}/t", dist_key="key", buckets=8)
        writers = spark.table("hot_keys.t").where("key is null").select(F.input_file_name()).distinct().count()
        assert writers > 3
        files = len(glob.glob(f"{scratch}/t/*.parquet"))
        sinks.append_table(rows.limit(1000).repartition(16), "hot_keys", "t", "key")
        assert len(glob.glob(f"{scratch}/t/*.parquet")) <= files + 8
        assert spark.table("hot_keys.t").count() == 401_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_counting_fact_rows_needs_no_fan_out(spark):
    """The match by artist joins what is already counted per artist."""
    for job in (jobs.top_listeners, jobs.check_not_null, jobs.check_widths):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        join = plan[plan.index("Join Inner, (artist"):]
        assert join.split("\n")[1].lstrip(" :+-").startswith("Aggregate"), job.__name__
