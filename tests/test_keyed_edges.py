"""Keyed tables on hand-built CSV rows: last write wins, upserts, order and failures."""

import pytest

from tunesmith.plans import keyed
from tunesmith.schemas import CSV_EVENT_FIELDS, CSV_EVENT_ROWS
from tunesmith.sources.csv_events import csv_event_scan, play_extract, read_quoted_csv, write_quoted_csv

HEADER = {c: c for c in CSV_EVENT_FIELDS}


def row(file_name, line_no, **fields):
    base = {c: "" for c in CSV_EVENT_FIELDS}
    base.update(auth="Logged In", level="free", method="PUT", page="NextSong", status="200",
                ts="1.54111E+12", registration="1540919166796")
    base.update(fields)
    return (file_name, line_no, *[base[c] for c in CSV_EVENT_FIELDS])


def header(file_name):
    return (file_name, 1, *[HEADER[c] for c in CSV_EVENT_FIELDS])


def play(file_name, line_no, session, item, user, song, artist="Band", first="Ann", last="Lee", length="200.5"):
    return row(file_name, line_no, artist=artist, firstName=first, lastName=last, gender="F",
               itemInSession=str(item), length=length, location='Town, "X", ST', sessionId=str(session),
               song=song, userId=str(user))


# Made-up listening rows: a resent correction, a session number reused by a
# second listener, a repeat play, a header-only file and a non-play event.
ROWS = [
    header("a/2018-11-01-events.csv"),
    play("a/2018-11-01-events.csv", 2, 904, 4, 10, "Paper Lanterns"),
    play("a/2018-11-01-events.csv", 3, 904, 5, 10, "Second Song"),
    play("a/2018-11-01-events.csv", 4, 655, 0, 10, "Song A", artist=" Leading Space"),
    row("a/2018-11-01-events.csv", 5, page="Home", sessionId="655", itemInSession="1", userId="10"),
    play("a/2018-11-01-events.csv", 6, 655, 2, 10, "Song A"),
    header("a/2018-11-02-events.csv"),
    play("a/2018-11-02-events.csv", 2, 904, 4, 11, "Reused By Other", first="Bo"),
    header("a/2018-11-03-events.csv"),
    header("a/2018-11-02-resent-events.csv"),
    play("a/2018-11-02-resent-events.csv", 2, 904, 5, 10, "Corrected Song"),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, CSV_EVENT_ROWS)


def test_a_keyed_table_may_have_any_column_of_the_extract(rows):
    table = keyed.KeyedTable("listeners_by_place", ("location", "level"), ("userId",),
                             ("location", "level", "userId", "gender", "first_name", "length"))
    found = keyed.view(keyed.keyed_rows(play_extract(rows), table), table)
    assert dict(found.dtypes) == {"location": "string", "level": "string", "userId": "int", "gender": "string",
                                  "first_name": "string", "length": "float"}
    assert sorted(map(tuple, found.collect())) == [('Town, "X", ST', "free", 10, "F", "Ann", 200.5),
                                                   ('Town, "X", ST', "free", 11, "F", "Bo", 200.5)]


def test_scan_types_fields_and_drops_headers(spark, rows):
    scanned = csv_event_scan(rows)
    assert scanned.count() == len([r for r in ROWS if r[1] > 1])
    first = scanned.where("file_name = 'a/2018-11-01-events.csv' AND line_no = 2").first()
    assert first.ts == 1541110000000 and first.sessionId == 904 and first.length == 200.5
    home = scanned.where("page = 'Home'").first()
    assert home.artist is None and home.song is None and home.length is None


def test_extract_keeps_leading_space_artist(spark, rows):
    extract = play_extract(rows)
    assert extract.count() == 6
    assert extract.where("artist = ' Leading Space'").count() == 1


def test_last_write_wins_across_files(spark, rows):
    table = keyed.keyed_rows(play_extract(rows), keyed.SONGS_PER_SESSION)
    got = {(r.sessionId, r.itemInSession): r.song for r in table.collect()}
    # Input order is file name by bytes: "...-02-events" < "...-02-resent-..." so the resent row wins.
    assert got[(904, 5)] == "Corrected Song"
    assert got[(904, 4)] == "Reused By Other"
    assert got[(655, 0)] == "Song A" and got[(655, 2)] == "Song A"


def test_songs_per_user_collapses_repeat_plays(spark, rows):
    table = keyed.keyed_rows(play_extract(rows), keyed.SONGS_PER_USER)
    assert table.where("song = 'Song A' AND user_id = 10").count() == 1


def test_incremental_load_equals_one_load_for_every_cut(spark, rows, scratch):
    files = sorted({r[0] for r in ROWS})
    full_store = keyed.KeyedStore("kfull", f"{scratch}/full")
    keyed.load(spark, play_extract(rows), full_store)
    expected = {t.name: sorted(keyed.view(keyed.stored(spark, full_store, t), t).collect()) for t in keyed.KEYED_TABLES}
    for i, cut in enumerate(files):
        store = keyed.KeyedStore(f"kcut{i}", f"{scratch}/cut{i}")
        keyed.load(spark, play_extract(rows.where(rows.file_name < cut)), store)
        second = play_extract(rows.where(rows.file_name >= cut))
        keyed.load(spark, second, store)
        keyed.load(spark, second, store)
        for t in keyed.KEYED_TABLES:
            assert sorted(keyed.view(keyed.stored(spark, store, t), t).collect()) == expected[t.name], (cut, t.name)


def test_lookups_return_rows_in_clustering_order(spark, rows, scratch):
    store = keyed.KeyedStore("klook", f"{scratch}/look")
    keyed.load(spark, play_extract(rows), store)
    playlist = keyed.user_session_playlist(keyed.stored(spark, store, keyed.SONGS_PER_USER_PER_SESSION), 10, 904)
    assert [r.itemInSession for r in playlist.collect()] == [4, 5]
    hit = keyed.song_at_session_item(keyed.stored(spark, store, keyed.SONGS_PER_SESSION), 904, 4).collect()
    assert [(r.artist, r.song) for r in hit] == [("Band", "Reused By Other")]
    listeners = keyed.song_listeners(keyed.stored(spark, store, keyed.SONGS_PER_USER), "Song A").collect()
    assert [(r.user_id, r.first_name) for r in listeners] == [(10, "Ann")]


def test_lookup_filter_reaches_the_scan(spark, rows, scratch):
    store = keyed.KeyedStore("kplan", f"{scratch}/plan")
    keyed.load(spark, play_extract(rows), store)
    q = keyed.song_at_session_item(keyed.stored(spark, store, keyed.SONGS_PER_SESSION), 904, 4)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "sessionId" in plan.split("PushedFilters")[1]


def test_blank_key_fails_the_load(spark):
    bad = spark.createDataFrame([header("f.csv"), play("f.csv", 2, "", 1, 10, "S")], CSV_EVENT_ROWS)
    with pytest.raises(Exception):
        keyed.keyed_rows(play_extract(bad), keyed.SONGS_PER_SESSION).collect()


def test_quoted_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up text with quotes, commas, leading spaces, accents and empty fields.
    texts = [('He said "hi", then left', " lead", "Zoë", "", "a,b,c", '""', "ünïcödé", "x" * 500,
              "  two spaces", "tab\there", "end")]
    df = spark.createDataFrame(texts * 3, ", ".join(f"c{i} string" for i in range(11)))
    from tunesmith.schemas import PLAY_EXTRACT
    df = df.toDF(*PLAY_EXTRACT.names)
    write_quoted_csv(df, f"{scratch}/extract")
    back = read_quoted_csv(spark, f"{scratch}/extract")
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{scratch}/extract/*.csv"))
    assert '"He said ""hi"", then left"' in text and '""' in text


def test_a_later_load_rewrites_only_files_with_changed_keys(spark, scratch):
    # Made-up plays: 400 sessions of one item each, then one session again and one new session.
    fields = {"artist": "A", "firstName": "F", "gender": "F", "lastName": "L", "length": "1.5", "level": "free",
              "location": "Here", "song": "S", "userId": "7", "itemInSession": "0"}
    extract = lambda name, sessions: spark.createDataFrame(
        [{**fields, "sessionId": str(s), "file_name": name, "line_no": k + 2, "song": f"S{s} {name}"} for k, s in enumerate(sessions)])
    table = keyed.SONGS_PER_SESSION
    store = keyed.KeyedStore("krewrite", scratch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would be one file
    keyed.load(spark, extract("a", range(400)), store, (table,))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    first = set(store.entry(spark, table.name)["files"])
    assert len(first) > 2
    for _ in range(2):
        keyed.load(spark, extract("b", [5, 1000]), store, (table,))
        second = set(store.entry(spark, table.name)["files"])
        assert len(first - second) == 1
    # A load of earlier rows changes nothing; a store opened anew finds the table by name.
    keyed.load(spark, extract("a", range(400)), store, (table,))
    assert set(store.entry(spark, table.name)["files"]) == second
    found = {r.sessionId: r.song for r in keyed.stored(spark, keyed.KeyedStore("krewrite", scratch), table.name).collect()}
    assert found == {**{s: f"S{s} a" for s in range(400)}, 5: "S5 b", 1000: "S1000 b"}


def test_declared_tables_check_their_columns_and_keys(spark, scratch):
    with pytest.raises(ValueError):
        keyed.declare("t", {"a": ("userAgent", "text")}, ["a"], [])
    with pytest.raises(ValueError):
        keyed.declare("t", {"a": ("artist", "text")}, ["a"], ["b"])
    table = keyed.declare("t", {"who": ("userId", "int"), "long": ("length", "float")}, ["who"], [])
    row = {"userId": "4", "length": "2.5", "file_name": "f", "line_no": 2}
    assert keyed.view(keyed.keyed_rows(spark.createDataFrame([row]), table), table).collect() == [(4, 2.5)]
    for bad in ({"userId": ""}, {"userId": "x"}, {"length": "long"}):
        with pytest.raises(Exception, match="blank|not a"):
            keyed.keyed_rows(spark.createDataFrame([{**row, **bad}]), table).collect()
