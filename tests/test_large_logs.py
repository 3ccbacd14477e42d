"""What jobs leave out so that they keep up with large logs: repeated work, and rows moved without need."""

from pyspark.sql import functions as F

from tunesmith.operators import graph, sketches
from tunesmith.operators.ids import dense_ids_in_place
from tunesmith.plans import lake
from tunesmith.schemas import LOG_EVENTS
from tunesmith.sources.json_logs import parse_log_events, read_log_lines
from tunesmith.sources.sinks import write_parquet


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plays(spark, rows):
    """Log rows of made-up plays, given as (listener, song, artist)."""
    full = [{"userId": u, "song": s, "artist": a, "page": "NextSong", "level": "free", "sessionId": 1, "ts": 1541030400000 + i,
             "length": 200.0, "log_file": "a.json", "line_no": i} for i, (u, s, a) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in LOG_EVENTS.fields) for r in full], LOG_EVENTS)


def test_frequent_items_are_merged_some_batches_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(sketches, "ROWS_PER_MERGE", 500)
    rows = [(f"hot{i % 3}" if i % 2 else f"cold{i}", None) for i in range(6000)]
    est = sketches.heavy_hitters(spark.createDataFrame(rows, "a string, b string").repartition(2), ["a", "b"], capacity=50)
    assert "MapInArrow" in plan(est)
    found = {r["a"]: r["count_est"] for r in est.collect()}
    assert all(1000 - 6000 / 51 <= found[f"hot{i}"] <= 1000 for i in range(3))


def test_ranks_of_a_well_mixed_graph_take_few_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: stored.append(1) or df.checkpoint())
    edges = [(f"v{a}", f"v{b}", 1.0) for a in range(12) for b in range(12) if a != 11]  # v11 has no out-edge
    ranks = graph.pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()
    assert all(abs(r["rank"] - 1 / 12) < 1e-10 for r in ranks) and len(ranks) == 12
    assert len(stored) < 8


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    spark.createDataFrame([(f"line {i}",) for i in range(50)], "value string").coalesce(1).write.text(f"{scratch}/logs")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = read_log_lines(spark, f"{scratch}/logs", "*.txt")
        assert "SortMergeJoin" not in plan(lines)
        assert {r["line_no"]: r["line"] for r in lines.collect()} == {i + 1: f"line {i}" for i in range(50)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_ids_in_place_are_dense_over_uneven_partitions(spark):
    df = spark.range(0, 1000, 1, 7).where("id < 100 or id > 700")
    out = dense_ids_in_place(df, "n", 5).collect()
    assert sorted(r["n"] for r in out) == list(range(5, 5 + df.count())) and len({r["id"] for r in out}) == len(out)


def test_copies_are_written_by_the_tasks_that_hold_the_rows(spark, scratch):
    df = spark.range(0, 90, 1, 3).withColumn("k", F.col("id") % 2)
    write_parquet(df, f"{scratch}/copy", ["k"], spread="tasks")
    back = spark.read.parquet(f"{scratch}/copy")
    assert len(back.inputFiles()) == 6 and back.count() == 90


def test_the_times_of_a_month_are_written_by_several_tasks(spark, scratch):
    november = spark.range(100_000).select((F.lit(1541030400000) + F.col("id")).alias("ts"), F.lit("NextSong").alias("page"))
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "16k")  # so that few rows count as many
    try:
        lake.write_table(lake.time(november), scratch, "time")
    finally:
        spark.conf.unset(smallest)
    files = lake.read_table(spark, scratch, "time").groupBy(F.input_file_name()) \
        .agg(F.count("*").alias("rows"), F.min("start_time").alias("first"), F.max("start_time").alias("last")).orderBy("first").collect()
    assert len(files) > 2 and sum(f["rows"] for f in files) == 100_000
    assert all(a["last"] < b["first"] for a, b in zip(files, files[1:]))


def test_a_log_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("a.json", 1, '{"page": "Home", "ts": 7}'), ("a.json", 2, "no JSON")], "log_file string, line_no long, line string")
    events, _ = parse_log_events(lines.repartition(2))
    # Once for its fields, and once more, only where it holds a bracket, to see that nothing follows it.
    assert plan(events).count("from_json(") == 2
    assert [(r["page"], r["ts"], r["line_no"]) for r in events.collect()] == [("Home", 7, 1)]
