"""Estimates and samples on the odd tables, against exact answers and their allowed error."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tunesmith import jobs
from tunesmith.plans import estimates
from tunesmith.plans.events import listener_plays, plays
from tunesmith.sources import tables


@pytest.fixture(scope="module")
def log(spark):
    return tables.log_events(spark, data_dir("odd"))


def test_distinct_listeners_within_five_percent(log):
    exact = {r.artist: r.n for r in listener_plays(log, ["artist"]).where("artist IS NOT NULL")
             .groupBy("artist").agg(F.count_distinct("userId").alias("n")).collect()}
    est = {r.artist: r.listeners_est for r in estimates.approx_listeners_per_artist(log).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - n) <= 0.05 * n for a, n in exact.items())


def test_session_length_quantiles_rank_condition(log):
    lengths = estimates.session_lengths(log).collect()
    got = {(r.level, r.q): r.value for r in estimates.approx_session_length_quantiles(log).collect()}
    for level in {r.level for r in lengths}:
        values = sorted(r.plays for r in lengths if r.level == level)
        n = len(values)
        for q in (0.5, 0.9, 0.99):
            target = math.ceil(q * n)
            v = got[(level, q)]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_songs_estimates_and_recall(log):
    counts = {(r.song, r.artist): r.n for r in plays(log, ["song", "artist"]).groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    k = 10
    got = estimates.approx_top_songs(log, k).collect()
    assert len(got) == k
    for r in got:
        assert abs(r.plays_est - counts[(r.song, r.artist)]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[k - 1]
    returned = {(r.song, r.artist) for r in got}
    assert all(key in returned for key, n in counts.items() if n > kth + 0.002 * total)


def test_stratified_sample_fraction_per_level(spark, log):
    f = 0.2
    sample = estimates.stratified_play_sample(log, f, seed=7)
    assert sample.columns == log.columns
    assert sample.select("log_file", "line_no").distinct().count() == sample.count()
    per_level = {r.level: r.n for r in plays(log, ["level"]).groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.level: r.n for r in sample.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    for level, n in per_level.items():
        assert abs(kept.get(level, 0) - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    again = estimates.stratified_play_sample(log, f, seed=7)
    assert sorted(again.select("log_file", "line_no").collect()) == sorted(sample.select("log_file", "line_no").collect())


def test_artist_rank_sums_to_one_and_components_cover_the_graph(spark):
    base = data_dir("sf0.001")
    ranks = jobs.artist_transition_rank(spark, base).collect()
    assert sum(r.rank for r in ranks) == pytest.approx(1.0, abs=1e-9)
    comps = jobs.artist_components(spark, base).collect()
    assert {r.artist for r in comps} == {r.artist for r in ranks}
    assert all(r.component <= r.artist for r in comps)
