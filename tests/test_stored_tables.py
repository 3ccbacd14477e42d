"""Tables that are added to, changed and read again after the session that stored them."""

import glob
import os
import subprocess
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tunesmith import jobs
from tunesmith.plans import lake, quality
from tunesmith.plans import warehouse as wh
from tunesmith.sources import tables

CUT = "log-data/2018/12/"


def rows(df, *left_out):
    return sorted(map(repr, df.drop(*left_out).collect()))


def files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/part-*", recursive=True)}


APPEND = """
import sys
from pyspark.sql import SparkSession
from tunesmith import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC") \\
    .config("spark.sql.shuffle.partitions", "5").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
jobs.warehouse_append(spark, sys.argv[1], "kept", sys.argv[2])
"""


def test_another_process_adds_to_a_warehouse(spark, scratch):
    base = data_dir("sf0.001")
    once = {r.table_name: r.row_count for r in jobs.warehouse_etl(spark, base, namespace="kept", root=scratch).collect()}
    subprocess.run([sys.executable, "-c", APPEND, base, scratch], check=True, timeout=300,
                   env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
    target = wh.WarehouseTarget("kept_again", scratch)
    wh.attach(spark, target)
    twice = {r.table_name: r.row_count for r in wh.row_counts(spark, target).collect()}
    assert twice == {t: n * (1 if t in ("staging_songs", "songs", "artists") else 2) for t, n in once.items()}
    # Buckets are read as they were written: a join on the bucketed key misses nothing.
    ids = spark.table(target.name("songplays"))
    assert ids.select("songplay_id").distinct().count() == twice["songplays"]


def test_files_of_unknown_tables_are_not_overwritten(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/songplays")
    with pytest.raises(Exception, match="(?i)non-empty"):
        jobs.warehouse_append(spark, data_dir("sf0.001"), "unknown_files", scratch)
    assert spark.read.parquet(f"{scratch}/songplays").count() == 3


def test_named_warehouse_reports(spark):
    base = data_dir("sf0.001")
    found = jobs.named_warehouse_reports(spark, base).collect()
    hours = {r.label: r["count"] for r in found if r.report == "hours"}
    assert hours == {str(r.hour): r["count"] for r in jobs.busiest_hours(spark, base).collect()}
    assert len([r for r in found if r.report == "listeners"]) == 5


def test_staging_parses_a_line_once_a_scan(spark):
    staged = jobs._staged(spark, data_dir("sf0.001")).events
    plan = staged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 3  # the object, the check of what follows it, and its generator


def test_lake_grows_by_files(spark, scratch):
    base = data_dir("sf0.001")
    log, catalog = tables.log_events(spark, base), tables.song_catalog(spark, base)
    late = log.where(F.col("log_file") >= CUT)
    lake.run(spark, log.where(F.col("log_file") < CUT), catalog, scratch)
    before, first = files(f"{scratch}/songplays"), lake.read_table(spark, scratch, "songplays").collect()
    lake.add_files(spark, late, catalog, scratch)
    grown = files(f"{scratch}/songplays")
    assert before.items() <= grown.items() and len(grown) > len(before)
    whole = f"{scratch}-whole"
    lake.run(spark, log, catalog, whole)
    for name in lake.LAYOUT:
        assert rows(lake.read_table(spark, scratch, name), "songplay_id") == rows(lake.read_table(spark, whole, name), "songplay_id")
    facts = lake.read_table(spark, scratch, "songplays").collect()
    assert set(first) <= set(facts) and len({r.songplay_id for r in facts}) == len(facts)
    lake.add_files(spark, late, catalog, scratch)
    assert files(f"{scratch}/songplays") == grown
    # A load that stopped after writing facts: its files don't count as loaded, and it is done again.
    done = spark.read.parquet(f"{scratch}/loaded_files").where("load = 0").collect()
    spark.createDataFrame(done).write.mode("overwrite").parquet(f"{scratch}/loaded_files")
    lake.add_files(spark, late, catalog, scratch)
    assert rows(lake.read_table(spark, scratch, "songplays"), "songplay_id") == sorted(map(repr, spark.createDataFrame(facts).drop("songplay_id").collect()))


def test_erased_listeners_leave_no_trace(spark, scratch):
    base = data_dir("sf0.001")
    log, catalog = tables.log_events(spark, base), tables.song_catalog(spark, base)
    # Made up for the test: a listener who is alone in a month.
    alone = log.where("page = 'NextSong'").limit(1).withColumns({"userId": F.lit("only-one"), "ts": F.lit(1500000000000)})
    lake.run(spark, log.unionByName(alone), catalog, scratch)
    facts, before = lake.read_table(spark, scratch, "songplays").collect(), files(f"{scratch}/songplays")
    months = {}
    for r in facts:
        months.setdefault(r.user_id, set()).add((r.year, r.month))
    someone = min(months, key=lambda u: (len(months[u]), u) if u != "only-one" else (99, u))
    lake.erase_listeners(spark, scratch, [someone, "only-one", "nobody"])
    assert sorted(lake.read_table(spark, scratch, "songplays").collect()) == sorted(r for r in facts if r.user_id not in (someone, "only-one"))
    for name in ("songplays", "users", "last_plays"):
        for f in files(f"{scratch}/{name}"):
            assert not {someone, "only-one"} & {r.user_id for r in spark.read.parquet(f).select("user_id").collect()}
    after = files(f"{scratch}/songplays")
    untouched = {f for f in before if not any(f"year={y}/month={m}/" in f for y, m in months[someone] | {(2017, 7)})}
    assert untouched and all(after.get(f) == before[f] for f in untouched)
    lake.erase_listeners(spark, scratch, [someone])
    assert files(scratch) == files(scratch) and files(f"{scratch}/songplays") == after


def test_near_catalog_matches(spark):
    # Made-up names: extra spaces, other case, wrongly decoded text, and lengths around the limit.
    wrong = "Beyoncé".encode().decode("latin-1")
    played = [("The  Oaks", "Rain", 200.0), ("the oaks", "RAIN ", 201.0), ("The Oaks", "Rain", 203.00001), (wrong, "Sun", 99.5),
              ("Elm", "Rain", 200.5), (None, "Rain", 200.0), ("The Oaks", "Rain", None), ("The Oaks", "Rain", 202.0), ("É", "X", 1.999998)]
    known = [("S1", "A1", "The Oaks", "Rain", 202.0), ("S0", "A2", "the OAKS", "rain", 200.5), ("S2", "A1", "The Oaks", "Rain", 200.5),
             ("S3", "A3", "Beyoncé", "Sun", 100.0), ("S4", "A4", "é", "x", 2.999998), ("S4", "A4", "é", "x", 2.999998)]
    log = spark.createDataFrame([(*p, "NextSong", "f", i) for i, p in enumerate(played)],
                                "artist string, song string, length double, page string, log_file string, line_no long")
    catalog = spark.createDataFrame(known, "song_id string, artist_id string, artist_name string, title string, duration double")

    def clean(text):
        try:
            text = text.encode("latin-1").decode()
        except UnicodeError:
            pass
        return " ".join(unicodedata.normalize("NFC", text).lower().split())

    want = []
    for artist, song, length in played:
        if None in (artist, song, length) or any(song == t and length == d for *_, t, d in known):
            continue
        near = [(round(abs(d - length), 5), s, a, d) for s, a, n, t, d in known
                if (clean(t), clean(n)) == (clean(song), clean(artist)) and round(abs(d - length), 5) <= 1]
        if near:
            want.append((artist, song, length, 1, *min(near)[1:]))
    assert len(want) == 4
    assert sorted(map(tuple, quality.near_catalog_matches(log, catalog).collect())) == sorted(want)


def test_songs_that_come_later(spark, scratch):
    base = data_dir("sf0.001")
    log, catalog = tables.log_events(spark, base), tables.song_catalog(spark, base)
    played = lake.songplay_rows(log, lake.songs(catalog)).where("song_id IS NOT NULL")
    # Made up for the test: a known song's record with a title that is chosen first, so its plays lose their match.
    known = played.where("song_id < 'SOI'").orderBy("song_id").first().song_id
    other = catalog.where(F.col("song_id") == known).limit(1).withColumn("title", F.lit(" another title"))
    early = catalog.where("song_id < 'SOI'")
    for late in (catalog.where("song_id >= 'SOI'"), other):
        root, whole = f"{scratch}/{late is other}", f"{scratch}/{late is other}-whole"
        lake.run(spark, log, early, root)
        first, before = lake.read_table(spark, root, "songplays").collect(), files(f"{root}/songplays")
        lake.add_songs(spark, log, late, root)
        lake.run(spark, log, early.unionByName(late), whole)
        for name in lake.LAYOUT:
            assert rows(lake.read_table(spark, root, name), "songplay_id") == rows(lake.read_table(spark, whole, name), "songplay_id")
        facts, after = lake.read_table(spark, root, "songplays").collect(), files(f"{root}/songplays")
        assert after != before and len({r.songplay_id for r in facts}) == len(facts)
        assert {r for r in first if r.song_id and (late is not other or r.song_id != known)} <= set(facts)
        lake.add_songs(spark, log, late, root)
        assert files(f"{root}/songplays") == after


def test_later_songs_leave_out_erased_listeners_and_stopped_loads(spark, scratch):
    base = data_dir("sf0.001")
    log, catalog = tables.log_events(spark, base), tables.song_catalog(spark, base)
    lake.run(spark, log, catalog.where("song_id < 'SOI'"), scratch)
    someone = log.where("page = 'NextSong' AND userId != ''").first().userId
    lake.erase_listeners(spark, scratch, [someone])
    # Facts as a load of new files leaves them that stopped before it counted.
    stopped = lake.read_table(spark, scratch, "songplays").limit(3).withColumn("songplay_id", F.lit(lake.IDS_PER_LOAD))
    stopped.write.mode("append").partitionBy("year", "month").parquet(f"{scratch}/songplays")
    lake.add_songs(spark, log, catalog.where("song_id >= 'SOI'"), scratch)
    assert rows(lake.read_table(spark, scratch, "songplays"), "songplay_id") == rows(
        lake.songplays(log.where(F.col("userId") != someone), lake.songs(catalog)), "songplay_id")
