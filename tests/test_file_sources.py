"""Reading event CSV and JSON log files from folder trees."""

import json
import os

from pyspark.sql import functions as F

from tunesmith.schemas import CSV_EVENT_FIELDS
from tunesmith.sources.csv_events import csv_event_scan, read_event_csv_files
from tunesmith.sources.json_logs import read_log_events, read_log_lines

HEADER = ",".join(f'"{c}"' for c in CSV_EVENT_FIELDS)


def _csv_line(**kw):
    values = {c: "" for c in CSV_EVENT_FIELDS}
    values.update(kw)
    return ",".join('"' + values[c].replace('"', '""') + '"' for c in CSV_EVENT_FIELDS)


def test_csv_files_in_nested_folders_with_a_header_only_file(spark, scratch):
    # Made-up event lines: a quoted comma, a doubled quote, a leading space, accents.
    os.makedirs(f"{scratch}/csv/2018/11", exist_ok=True)
    os.makedirs(f"{scratch}/csv/2018/12", exist_ok=True)
    lines_a = [HEADER,
               _csv_line(artist=' Sigur "Ros"', auth="Logged In", firstName="Zoë", itemInSession="0",
                         length="231.4455", level="free", location="Kes, OR-WA", method="PUT", page="NextSong",
                         registration="1.54094E+12", sessionId="904", song="Hey, you", status="200",
                         ts="1.54111E+12", userId="10"),
               _csv_line(auth="Logged Out", itemInSession="1", level="free", method="GET", page="Home",
                         sessionId="904", status="200", ts="1541110000123")]
    open(f"{scratch}/csv/2018/11/a.csv", "w", encoding="utf-8").write("\r\n".join(lines_a) + "\r\n")
    open(f"{scratch}/csv/2018/12/b.csv", "w", encoding="utf-8").write(HEADER + "\r\n")
    open(f"{scratch}/csv/2018/12/notes.txt", "w").write("not an event file\n")
    rows = read_event_csv_files(spark, f"{scratch}/csv")
    assert rows.count() == 4
    scanned = {r.line_no: r for r in csv_event_scan(rows).collect()}
    assert set(scanned) == {2, 3}
    assert scanned[2].artist == ' Sigur "Ros"' and scanned[2].song == "Hey, you" and scanned[2].firstName == "Zoë"
    assert scanned[2].ts == 1541110000000 and scanned[2].location == "Kes, OR-WA"
    assert scanned[3].artist is None and scanned[3].ts == 1541110000123 and scanned[3].userId is None


def test_json_log_files_keep_file_and_line(spark, scratch):
    os.makedirs(f"{scratch}/log/2018/11", exist_ok=True)
    events = [{"artist": "A", "page": "NextSong", "ts": 1541110000000, "userId": "7", "sessionId": 3},
              {"page": "Home", "ts": 1541110000500, "userId": "7", "sessionId": "3"}]
    text = json.dumps(events[0]) + "\n\n" + json.dumps(events[1]) + "\n"
    open(f"{scratch}/log/2018/11/2018-11-01-events.json", "w").write(text)
    lines = sorted(read_log_lines(spark, f"{scratch}/log").collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in lines] == [1, 2, 3] and lines[1].line == ""
    parsed = {r.line_no: r for r in read_log_events(spark, f"{scratch}/log").collect()}
    assert parsed[1].artist == "A" and parsed[1].sessionId == 3 and parsed[3].page == "Home"


def test_a_large_file_is_numbered_by_several_tasks(spark, scratch):
    os.makedirs(f"{scratch}/log a+b/x", exist_ok=True)
    for name, count in (("x/big.json", 5000), ("small.json", 3)):
        open(f"{scratch}/log a+b/{name}", "w", newline="").write("".join(f"{name} {n}\r\n" for n in range(1, count + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = read_log_lines(spark, f"{scratch}/log a+b")
        assert lines.select(F.spark_partition_id()).distinct().count() > 3
        found = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 5003 and all(r.line == f"{r.log_file} {r.line_no}\r" for r in found)
