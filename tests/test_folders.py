"""Tables with a folder for each of very many values."""

import os

from tunesmith.plans import lake
from tunesmith.schemas import LOG_EVENTS, SONG_CATALOG
from tunesmith.sources.folders import add_to_folders, read_folders
from tunesmith.sources.sinks import write_parquet

KEYS = ("year", "artist_id")
# Made up for the test: ids with every kind of character that the name of a folder can't hold as it is.
IDS = ["AR1", "a b", "a+b", "50%", "%41", "x/y", "k=v", "ü:ñ", "q?#", "[{^}]", "tab\t", "'\"*\\", ".", "", None]


def songs(spark, ids, year=1999):
    return spark.createDataFrame([(f"S{i}", "t", a, None if i % 3 == 2 else year, 1.5) for i, a in enumerate(ids)], lake.LAKE_SONGS)


def folders(path):
    return {os.path.relpath(at, path) for at, _, files in os.walk(path) if any(f.startswith("part-") for f in files)}


def rows(df):
    return sorted(map(repr, df.collect()))


def test_folders_are_those_of_sparks_writer(spark, scratch):
    df = songs(spark, IDS)
    write_parquet(df, f"file:{scratch}/own", KEYS, spread="folders")
    write_parquet(df, f"file:{scratch}/spark", KEYS)
    assert folders(f"{scratch}/own") == folders(f"{scratch}/spark")
    read = lambda name: read_folders(spark, f"file:{scratch}/{name}", lake.LAKE_SONGS, KEYS)
    usual = spark.read.schema(lake.LAKE_SONGS).parquet(f"{scratch}/own").select(*lake.LAKE_SONGS.names)
    assert rows(read("own")) == rows(read("spark")) == rows(usual)
    assert rows(read("own").na.fill("")) == rows(df.na.fill(""))


def test_a_song_folder_holds_one_file_and_nothing_is_left_beside(spark, scratch):
    root = f"file:{scratch}"
    lake.write_table(songs(spark, ["A", "B", "C", "B"]), root, "songs")
    assert all(len(os.listdir(f"{scratch}/songs/{f}")) == 1 for f in folders(f"{scratch}/songs"))
    assert not [f for f in os.listdir(f"{scratch}/songs") if f.startswith("_") and f != "_SUCCESS"]


def test_rows_are_added_or_replace_all_others(spark, scratch):
    root, read = f"file:{scratch}", lambda: rows(lake.read_table(spark, f"file:{scratch}", "songs"))
    first, second = songs(spark, ["A", "B"]), songs(spark, ["B", "D"], 2001)
    lake.write_table(first, root, "songs")
    lake.write_table(second, root, "songs", "append")
    lake.write_table(first, root, "songs", "append")
    assert read() == rows(first.union(first).union(second))
    lake.write_table(second, root, "songs")
    assert read() == rows(second)
    lake.write_table(second.limit(0), root, "songs")
    assert read() == []


def test_filters_decide_which_song_files_are_opened(spark, scratch):
    lake.write_table(songs(spark, ["A", "B", "C", "D"]), f"file:{scratch}", "songs")
    with open(next(f"{at}/{f[0]}" for at, _, f in os.walk(f"{scratch}/songs") if at.endswith("=B")), "w") as broken:
        broken.write("made up for the test: not a Parquet file")
    table = lake.read_table(spark, f"file:{scratch}", "songs")
    assert [r.song_id for r in table.where("year = 1999 and artist_id = 'A'").collect()] == ["S0"]


def test_song_rows_are_counted_without_a_list_of_all_files(spark, scratch):
    root = f"file:{scratch}"
    lake.run(spark, spark.createDataFrame([], LOG_EVENTS), spark.createDataFrame([], SONG_CATALOG), root)
    counts = lambda: {r.table_name: r.row_count for r in lake.folder_counts(spark, root).collect()}
    assert "songs" not in counts()
    lake.write_table(songs(spark, IDS), root, "songs")
    lake.write_table(songs(spark, ["AR1", "new", None], 2001), root, "songs", "append")
    assert counts()["songs"] == len(IDS) + 3
    assert not [f for f in lake.folder_counts(spark, root).inputFiles() if "/songs/" in f]


def test_tasks_can_write_to_the_same_folders(spark, scratch):
    df = songs(spark, ["A", "B", "C"] * 20)
    os.makedirs(f"{scratch}/songs")
    add_to_folders(df.repartition(8), f"{scratch}/songs", KEYS)
    assert rows(lake.read_table(spark, f"file:{scratch}", "songs")) == rows(df)
    assert not [f for f in os.listdir(f"{scratch}/songs") if f.startswith("_staged")]
