"""Listening paths as graphs: song-to-song transitions and the artist graph they induce.

A transition is a play followed by the next play of the same listener
session, in item order (ties by time, then file and line). The previous play
is found with bucketed windows (:func:`with_previous`, 256 items per bucket),
so a very long session is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.operators.graph import connected_components, pagerank
from tunesmith.operators.timeline import with_previous
from tunesmith.plans.events import PLAYS_SQL, listener_plays

SESSION_ORDER = ["itemInSession", "ts", "log_file", "line_no"]
ITEMS_PER_BUCKET = 256


def transitions(log: DataFrame) -> DataFrame:
    """Every (previous play, play) pair within a listener session: from/to song and artist."""
    p = listener_plays(log, ["sessionId", "itemInSession", "ts", "song", "artist"])
    bucket = F.floor(F.col("itemInSession") / ITEMS_PER_BUCKET)
    linked = with_previous(p, ["userId", "sessionId"], SESSION_ORDER, ["song", "artist"], bucket)
    return linked.where(F.col("prev_exists")).select(
        F.col("prev_song").alias("from_song"), F.col("prev_artist").alias("from_artist"),
        F.col("song").alias("to_song"), F.col("artist").alias("to_artist"))


def song_transition_counts(log: DataFrame) -> DataFrame:
    """How often each (song, artist) is followed by each other (song, artist) in a session."""
    return transitions(log).groupBy("from_song", "from_artist", "to_song", "to_artist") \
        .agg(F.count(F.lit(1)).alias("transitions"))


SONG_TRANSITION_COUNTS_SQL = f"""
WITH p AS (SELECT * FROM ({PLAYS_SQL}) x WHERE userId IS NOT NULL AND userId <> ''),
t AS (SELECT lag(song) OVER w AS from_song, lag(artist) OVER w AS from_artist,
             song AS to_song, artist AS to_artist, row_number() OVER w AS rn
      FROM p WINDOW w AS (PARTITION BY userId, sessionId ORDER BY itemInSession, ts, log_file, line_no))
SELECT from_song, from_artist, to_song, to_artist, COUNT(*) AS transitions
FROM t WHERE rn > 1 GROUP BY 1, 2, 3, 4
"""


def artist_edges(log: DataFrame) -> DataFrame:
    """Artist-to-artist transition counts (self-loops included) as weighted edges."""
    t = song_transition_counts(log)
    e = t.where(F.col("from_artist").isNotNull() & F.col("to_artist").isNotNull())
    return e.groupBy(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst")) \
        .agg(F.sum("transitions").cast("double").alias("weight"))


def artist_transition_rank(log: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of artists over the transition graph, weighted by transition counts."""
    ranks = pagerank(artist_edges(log), damping=damping, tol=tol)
    return ranks.select(F.col("vertex").alias("artist"), "rank")


def artist_components(log: DataFrame) -> DataFrame:
    """Artists grouped by transitions in either direction; component = smallest artist reachable."""
    comps = connected_components(artist_edges(log).select("src", "dst"))
    return comps.select(F.col("vertex").alias("artist"), "component")
