"""Operators against brute-force versions on small generated rows (with a hot key)."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunesmith.operators.dedup import last_write_wins, smallest_record
from tunesmith.operators.graph import connected_components, pagerank
from tunesmith.operators.ids import dense_ids
from tunesmith.operators.sketches import heavy_hitters
from tunesmith.operators.timeline import running_count, time_bucket, with_previous


def test_dense_ids_equal_a_global_row_number(spark):
    rnd = random.Random(1)
    rows = [(rnd.randrange(0, 5_000_000), rnd.choice(["a", "b", None]), rnd.randrange(3)) for _ in range(3000)]
    rows += rows[:50]  # exact repeats take consecutive ids
    df = spark.createDataFrame(rows, "t long, u string, v int")
    out = dense_ids(df, [F.col("t").asc(), F.col("u").asc_nulls_first(), F.col("v").asc()],
                    F.floor(F.col("t") / 60_000), "id", 100).collect()
    assert sorted(r.id for r in out) == list(range(100, 100 + len(rows)))
    keyed = sorted(((r.t, r.u is not None, r.u or "", r.v), r.id) for r in out)
    assert [i for _, i in keyed] == sorted(i for _, i in keyed)


def _brute_previous(rows):
    prev, last = {}, {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        prev[(r[0], r[1], r[2])] = last.get(r[0])
        last[r[0]] = r
    return prev


def test_timeline_previous_and_running_count_with_a_hot_key(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(4000):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randrange(30)}"
        rows.append((user, rnd.randrange(0, 40 * 3_600_000), i, rnd.choice(["free", "paid"])))
    df = spark.createDataFrame(rows, "user string, ts long, line long, level string")
    bucket = time_bucket(F.col("ts"))
    out = with_previous(df, ["user"], ["ts", "line"], ["level"], bucket)
    expected = _brute_previous(rows)
    for r in out.collect():
        p = expected[(r.user, r.ts, r.line)]
        assert r.prev_exists == (p is not None)
        if p is not None:
            assert (r.prev_ts, r.prev_line, r.prev_level) == (p[1], p[2], p[3])
    flagged = df.withColumn("flag", F.col("level") == "paid")
    counted = {(r.user, r.line): r.n for r in
               running_count(flagged, ["user"], ["ts", "line"], "flag", bucket, "n").collect()}
    seen = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        seen[r[0]] = seen.get(r[0], 0) + (r[3] == "paid")
        assert counted[(r[0], r[2])] == seen[r[0]]


def test_smallest_record_puts_nulls_last_and_never_mixes_records(spark):
    df = spark.createDataFrame([("k", None, 1.0), ("k", "b", None), ("k", "b", 2.0), ("j", None, None)],
                               "key string, a string, b double")
    got = {r.key: (r.a, r.b) for r in smallest_record(df, ["key"], ["a", "b"], []).collect()}
    assert got == {"k": ("b", 2.0), "j": (None, None)}


def test_last_write_wins_keeps_the_last_row(spark):
    df = spark.createDataFrame([("k", "f1", 2, "x"), ("k", "f2", 1, "y"), ("k", "f1", 9, "z")],
                               "key string, f string, n long, v string")
    got = last_write_wins(df, ["key"], ["f", "n"], ["v"]).collect()
    assert [(r.f, r.n, r.v) for r in got] == [("f2", 1, "y")]


def _numpy_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[ix[s], ix[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(3)
    names = [f"a{i}" for i in range(25)]
    edges = [(rnd.choice(names), rnd.choice(names), float(rnd.randrange(1, 5))) for _ in range(60)]
    edges.append(("a0", "a0", 3.0))
    edges.append(("a1", "sink", 1.0))
    got = {r.vertex: r.rank for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    want = _numpy_pagerank(edges)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(4)
    names = [f"n{i:02d}" for i in range(40)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(30)] + [("solo", "solo")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    vertices = {a for a, _ in edges} | {b for _, b in edges}
    members = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    assert got == want


def test_heavy_hitters_error_is_bounded(spark):
    rnd = random.Random(5)
    items = [f"s{int(rnd.paretovariate(1.1))}" for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in items], "song string").repartition(6)
    capacity = 50
    est = {r.song: r.count_est for r in heavy_hitters(df, ["song"], capacity).collect()}
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    bound = len(items) / (capacity + 1)
    for song, n in exact.items():
        assert n - bound - 1e-9 <= est.get(song, 0.0) <= n


def test_a_long_chain_is_one_component(spark):
    n = 5000
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(n - 1)] + [(n, n)], "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**{v: 0 for v in range(n)}, n: n}
