"""Data-quality reports on the log and the catalog.

They measure what the loads have to cope with: repeated and late rows,
broken session numbering, plays the catalog cannot match, conflicting
catalog records, and the fan-out of matching plays to songs by artist name.
Each report is an aggregation; joins against the catalog happen after the
plays are counted per join key, so a popular song or artist is one row on
the join's big side, not millions.

Each ``*_SQL`` constant states in DuckDB SQL what the report beside it
returns, over views named ``log_events`` and ``song_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.functions.calendar import utc_date
from tunesmith.functions.text import cleaned_name, file_date
from tunesmith.plans.events import EVENTS_SQL, PLAYS_SQL, events, listener_events, plays

_LISTENER = "userId IS NOT NULL AND userId <> ''"


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Per log file: rows, distinct line numbers, and how many rows repeat a line."""
    counted = log.groupBy("log_file").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_distinct("line_no").alias("distinct_lines"))
    return counted.withColumn("repeated", F.col("total") - F.col("distinct_lines"))


DUPLICATE_LOG_ROWS_SQL = """
SELECT log_file, COUNT(*) AS total, COUNT(DISTINCT line_no) AS distinct_lines,
       COUNT(*) - COUNT(DISTINCT line_no) AS repeated
FROM log_events GROUP BY log_file
"""


def late_arrivals(log: DataFrame) -> DataFrame:
    """Rows (any page) arriving in a file dated after their event's UTC date, by days late."""
    e = events(log, ["ts"])
    dated = e.select(file_date(F.col("log_file")).alias("file_date"),
                     F.datediff(file_date(F.col("log_file")), utc_date(F.col("ts"))).alias("days_late"))
    late = dated.where(F.col("days_late") > 0)
    return late.groupBy("file_date", F.col("days_late").cast("int").alias("days_late")) \
        .agg(F.count(F.lit(1)).alias("rows"))


LATE_ARRIVALS_SQL = f"""
WITH e AS (SELECT CAST(regexp_extract(log_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM ({EVENTS_SQL}) x)
SELECT file_date, CAST(file_date - d AS INT) AS days_late, COUNT(*) AS rows
FROM e WHERE file_date - d > 0 GROUP BY 1, 2
"""


def page_status_counts(log: DataFrame) -> DataFrame:
    """Events of any page per (page, status, auth)."""
    e = events(log, ["page", "status", "auth"])
    return e.groupBy("page", "status", "auth").agg(F.count(F.lit(1)).alias("events"))


PAGE_STATUS_COUNTS_SQL = f"""
SELECT page, status, auth, COUNT(*) AS events FROM ({EVENTS_SQL}) e GROUP BY 1, 2, 3
"""


def session_item_gaps(log: DataFrame) -> DataFrame:
    """Listener sessions whose item numbers skip values or repeat."""
    e = listener_events(log, ["sessionId", "itemInSession"])
    s = e.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count_distinct("itemInSession").alias("items"), F.count(F.lit(1)).alias("rows"),
        F.max("itemInSession").alias("max_item"))
    bad = s.where((F.col("items") != F.col("max_item") + 1) | (F.col("rows") != F.col("items")))
    return bad.withColumn("missing", F.col("max_item") + 1 - F.col("items"))


SESSION_ITEM_GAPS_SQL = f"""
SELECT * , max_item + 1 - items AS missing FROM (
  SELECT userId AS user_id, sessionId AS session_id, COUNT(DISTINCT itemInSession) AS items,
         COUNT(*) AS rows, MAX(itemInSession) AS max_item
  FROM ({EVENTS_SQL}) e WHERE {_LISTENER} GROUP BY userId, sessionId)
WHERE items <> max_item + 1 OR rows <> items
"""


def unmatched_keys(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``artist``, ``song`` and ``length`` of plays without a catalog row of that title and exact duration, and their number ``n``."""
    p = plays(log, ["artist", "song", "length"])
    per_key = p.groupBy("artist", "song", "length").agg(F.count(F.lit(1)).alias("n"))
    pairs = catalog.select(F.col("title").alias("_t"), F.col("duration").alias("_d")).distinct()
    return per_key.join(pairs, (per_key["song"] == pairs["_t"]) & (per_key["length"] == pairs["_d"]), "left_anti")


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played (artist, song) pairs the catalog cannot match on title and exact duration.

    Plays are first counted per (artist, song, length), then anti-joined
    with the catalog's distinct (title, duration); ``title_known`` tells
    whether the title exists in the catalog at all.
    """
    counted = unmatched_keys(log, catalog).groupBy("artist", "song").agg(F.sum("n").alias("plays"))
    titles = catalog.select(F.col("title").alias("_title")).distinct().withColumn("_known", F.lit(True))
    flagged = counted.join(titles, counted["song"] == titles["_title"], "left")
    return flagged.select("artist", "song", "plays",
                          F.coalesce(F.col("_known"), F.lit(False)).alias("title_known"))


UNMATCHED_PLAYS_SQL = f"""
WITH p AS (SELECT * FROM ({PLAYS_SQL}) x
           WHERE NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = x.song AND c.duration = x.length))
SELECT artist, song, COUNT(*) AS plays,
       EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = p.song) AS title_known
FROM p GROUP BY artist, song
"""


#: Seconds by which a play's length may differ from the catalog's duration.
NEAR_SECONDS = 1.0


def near_catalog_matches(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog row that unmatched plays probably mean: same cleaned title and artist, nearly the same length.

    Durations are binned by twice the tolerance, so a near row is in the play's
    bin or a neighbouring one, and the join stays an equi-join however many
    versions of a song the catalog has. The nearest row wins, then the smallest
    ``song_id``, ``artist_id`` and duration.
    """
    width = 2 * NEAR_SECONDS
    spelled = lambda *columns: [cleaned_name(F.col(c)).alias(f"_{k}") for k, c in enumerate(columns)]
    missed = unmatched_keys(log, catalog).select("artist", "song", "length", F.col("n").alias("plays"), *spelled("song", "artist"))
    bins = F.floor(F.col("length") / width)
    missed = missed.withColumn("_bin", F.explode(F.array(bins - 1, bins, bins + 1)))
    records = catalog.select("song_id", "artist_id", "duration", *spelled("title", "artist_name"),
                             F.floor(F.col("duration") / width).alias("_bin")).distinct()
    apart = F.round(F.abs(F.col("duration") - F.col("length")), 5)
    near = missed.join(records, ["_0", "_1", "_bin"]).withColumn("_apart", apart).where(F.col("_apart") <= NEAR_SECONDS)
    best = F.min(F.struct("_apart", "song_id", "artist_id", "duration")).alias("best")
    return near.groupBy("artist", "song", "length", "plays").agg(best) \
        .select("artist", "song", "length", "plays", "best.song_id", "best.artist_id", "best.duration")


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids with more than one distinct record (nulls equal), with versions and copies."""
    records = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_song = records.groupBy("song_id").agg(F.count(F.lit(1)).alias("versions"),
                                              F.sum("_n").alias("copies"))
    return per_song.where(F.col("versions") > 1)


CATALOG_CONFLICTS_SQL = """
WITH r AS (SELECT song_id, COUNT(*) AS n FROM song_catalog
           GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                    artist_name, song_id, title, duration, year)
SELECT song_id, COUNT(*) AS versions, SUM(n) AS copies FROM r GROUP BY song_id HAVING COUNT(*) > 1
"""


def artist_join_fanout(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many catalog rows each play meets when matched by artist name alone.

    Plays are counted per artist and catalog rows per artist name before the
    join, so the join holds one row per artist on each side.
    """
    p = plays(log, ["artist"])
    per_artist = p.groupBy("artist").agg(F.count(F.lit(1)).alias("_plays"))
    songs = catalog.where(F.col("artist_name").isNotNull()).groupBy("artist_name") \
        .agg(F.count(F.lit(1)).alias("_songs"))
    joined = per_artist.join(songs, per_artist["artist"] == songs["artist_name"], "left")
    matches = F.coalesce(F.col("_songs"), F.lit(0)).cast("long")
    per_match = joined.groupBy(matches.alias("matches")).agg(F.sum("_plays").alias("plays"))
    return per_match.select("matches", "plays", (F.col("plays") * F.col("matches")).alias("rows"))


ARTIST_JOIN_FANOUT_SQL = f"""
WITH m AS (SELECT p.log_file, p.line_no,
                  (SELECT COUNT(*) FROM song_catalog c WHERE c.artist_name = p.artist) AS matches
           FROM ({PLAYS_SQL}) p)
SELECT CAST(matches AS BIGINT) AS matches, COUNT(*) AS plays, CAST(COUNT(*) * matches AS BIGINT) AS rows
FROM m GROUP BY matches
"""
