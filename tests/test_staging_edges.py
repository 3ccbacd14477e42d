"""JSON-paths staging and the warehouse builders on hand-built lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tunesmith.plans import warehouse as wh
from tunesmith.schemas import LOG_JSON_LINES, SONG_CATALOG
from tunesmith.functions.casts import numeric, strict_int
from tunesmith.sources.json_logs import parse_log_events, stage_log_events

PATHS = ["$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName", "$.length",
         "$.level", "$.location", "$.method", "$.page", "$.registration", "$.sessionId", "$.song",
         "$.status", "$.ts", "$.userAgent", "$.userId"]


def event(**kw):
    base = {"artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
            "lastName": "Lee", "length": 200.5, "level": "free", "location": "Town, ST", "method": "PUT",
            "page": "NextSong", "registration": 1540919166796.0, "sessionId": 7, "song": "Song",
            "status": 200, "ts": 1541110000123, "userAgent": "Agent", "userId": "10"}
    base.update(kw)
    return base


def lines_df(spark, lines):
    return spark.createDataFrame([("f.json", i + 1, ln) for i, ln in enumerate(lines)], LOG_JSON_LINES)


def paths_df(spark):
    return spark.createDataFrame(list(enumerate(PATHS)), "position int, path string")


def test_reasons_and_every_line_in_exactly_one_output(spark):
    ok = json.dumps(event())
    missing = dict(event()); missing.pop("auth")
    lines = [
        ok,
        "",                                                    # blank
        ok[:40],                                               # cut short
        "[1, 2]",                                              # not an object
        json.dumps(missing),                                   # required key missing
        json.dumps(event(ts=None)),                            # required value null
        json.dumps(event(sessionId="x7")),                     # required value does not convert
        json.dumps(event(gender="FF")),                        # too wide
        json.dumps(event(firstName="é" * 8)),                  # 16 UTF-8 bytes in 8 letters
        json.dumps(event(extra={"nested": [1, 2]})),           # extra nested key is ignored
        json.dumps(event(itemInSession="3", sessionId="9")),   # digits sent as text
        json.dumps(event(userId="")),                          # logged out: user id null
        json.dumps(event(firstName="Zoë"), ensure_ascii=True), # escaped non-ASCII
        json.dumps(event(firstName="Zoë"), ensure_ascii=False),
        json.dumps(event(length="oops")),                      # optional field that does not convert
    ]
    staged, rejected = stage_log_events(lines_df(spark, lines), paths_df(spark))
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {2: "parse", 3: "parse", 4: "parse", 5: "required", 6: "required", 7: "required",
                       8: "width", 9: "width"}
    got = {r.line_no: r for r in staged.collect()}
    assert set(got) | set(reasons) == set(range(1, len(lines) + 1)) and not set(got) & set(reasons)
    assert got[11].iteminsession == 3 and got[11].session_id == 9
    assert got[12].user_id is None
    assert got[13].first_name == "Zoë" and got[14].first_name == "Zoë"
    assert got[15].length is None
    assert got[1].ts == dt.datetime(2018, 11, 1, 22, 6, 40, 123000)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, SONG_CATALOG)


def test_artist_match_fans_out_and_ids_are_dense(spark):
    catalog = _catalog(spark, [
        (1, "AR1", None, None, "", "Band", "SO1", "Song", 200.5, 2000),
        (1, "AR1", None, None, "", "Band", "SO2", "Other", 100.0, 0),
        (1, "AR1", None, None, "", "Band", "SO2", "Other", 100.0, 0),       # a repeated record
        (1, "AR2", None, None, "", "band", "SO3", "Song", 200.5, 0),        # differs by case only
        (1, "AR3", None, None, "", "Band", "SO4567890123456789012", "L", 1.0, 0),  # 21-byte id
    ])
    evts = [event(ts=1541110000000 + i, sessionId=i % 3, userId=str(10 + i % 2)) for i in range(30)]
    evts.append(event(artist="Nobody"))
    lines = lines_df(spark, [json.dumps(e) for e in evts])
    staged = wh.stage(lines, paths_df(spark), catalog)
    fact = wh.songplays(staged.events, staged.songs).collect()
    # Each play pairs with 3 rows of "Band" (SO1, SO2 twice); the 21-byte song id is left out.
    assert len(fact) == 30 * 3
    ids = sorted(r.songplay_id for r in fact)
    assert ids == list(range(len(fact)))
    ordered = sorted(fact, key=lambda r: r.songplay_id)
    keys = [(r.start_time, r.user_id, r.session_id, r.song_id) for r in ordered]
    assert keys == sorted(keys)


def test_calendar_traps(spark):
    # Sunday 2018-12-30, Monday 2018-12-31 (ISO week 1 of 2019, calendar year 2018) and a last millisecond.
    stamps = [1546128000000, 1546214400000, 1546300799999]
    lines = lines_df(spark, [json.dumps(event(ts=t)) for t in stamps])
    staged = wh.stage(lines, paths_df(spark), _catalog(spark, []))
    rows = sorted(wh.time_table(staged.events).collect())
    assert [(r.weekday, r.week, r.year, r.month, r.day) for r in rows] == [
        (0, 52, 2018, 12, 30), (1, 1, 2018, 12, 31), (1, 1, 2018, 12, 31)]
    assert rows[2].hour == 23 and rows[2].start_time.microsecond == 999000


def test_checks_report_seeded_violations(spark):
    catalog = _catalog(spark, [(1, "AR1", None, None, "", "Band", "SO1", "Song", 200.5, 2000),
                               (1, "AR9", None, None, "", "Solo", "SO" + "9" * 19, "Long", 1.0, 0)])
    evts = [event(userAgent=None), event(userId="11", firstName=None), event(artist="Solo")]
    lines = lines_df(spark, [json.dumps(e) for e in evts])
    staged = wh.stage(lines, paths_df(spark), catalog)
    nulls = {(r.table_name, r.column_name): r.null_rows for r in wh.not_null_report(staged).collect()}
    assert nulls[("songplays", "user_agent")] == 1 and nulls[("users", "first_name")] == 1
    widths = {(r.table_name, r.column_name): r.over_rows for r in wh.width_report(staged).collect()}
    assert widths[("songplays", "song_id")] == 1 and widths[("songs", "song_id")] == 1
    assert widths[("songplays", "level")] == 0
    star = wh.build_star(staged).tables()
    pk = {(r.table_name, r.key_value): r.rows for r in wh.primary_key_report(star).collect()}
    assert pk == {("time", "2018-11-01 22:06:40.123"): 3}
    fk = wh.foreign_key_report({**star, "songs": star["songs"].where(F.col("song_id") != "SO1")}).collect()
    assert sorted((r.column_name, r.missing_value, r.rows) for r in fk) == [("song_id", "SO1", 1), ("user_id", "11", 1)]


def test_only_one_standard_json_object_per_line_is_accepted(spark):
    good = json.dumps(event())
    # Made-up deliveries: the first five hold one object each, the others don't.
    lines = [good, f"\t{good}", f"{good}\r", f"  {good}  ", "{}",
             good + good, f"{good} {good}", f"{good}, {good}", good + " trailing }", good.replace('"', "'"),
             good.replace("200.5", "NaN"), "null", "7", '"text"', f"[{good}]", "]", "", "   ", good[:-1], f"{good}] [{good}"]
    staged, rejected = stage_log_events(lines_df(spark, lines), paths_df(spark))
    assert {r.line_no for r in staged.collect()} == {1, 2, 3, 4}
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {5: "required", **{k: "parse" for k in range(6, len(lines) + 1)}}
    events, bad = parse_log_events(lines_df(spark, lines))
    assert {r.line_no for r in events.collect()} == {1, 2, 3, 4, 5}
    assert {r.line_no for r in bad.collect()} == set(range(6, len(lines) + 1))


def test_log_rows_convert_numbers_sent_as_text(spark):
    events, _ = parse_log_events(lines_df(spark, [json.dumps(event(sessionId="7", ts="1541110000123", status="x"))]))
    row = events.first()
    assert (row.sessionId, row.ts, row.status, row.registration) == (7, 1541110000123, None, 1540919166796.0)


def test_bad_text_fails_a_strict_load_without_ansi_mode(spark):
    good, bad = (spark.createDataFrame([(v,) for v in values], "v string") for values in (("7", ""), ("x7",)))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert [r[0] for r in good.select(strict_int(F.col("v"))).collect()] == [7, None]
        with pytest.raises(Exception, match="x7"):
            bad.select(strict_int(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_numeric_rounds_and_gives_null_for_what_does_not_fit(spark):
    texts = ["1540919166796.0", "2.5", "-2.5", "0.49", "1.54111E+12", "9999999999999999999", "", "x", "NaN", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [None if r[0] is None else int(r[0]) for r in df.select(numeric(F.col("t"))).collect()]
    assert found == [1540919166796, 3, -3, 0, 1541110000000, None, None, None, None, None]
    doubles = spark.createDataFrame([(2.5,), (-0.5,), (1e30,), (float("inf"),), (float("nan"),)], "d double")
    assert [None if r[0] is None else int(r[0]) for r in doubles.select(numeric(F.col("d"))).collect()] == [3, -1, None, None, None]
    assert [str(r[0]) for r in doubles.limit(1).select(numeric(F.col("d"), 10, 2)).collect()] == ["2.50"]
