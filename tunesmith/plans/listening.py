"""How listeners use the service: activity, sessions, levels and favourites.

All analyses read the parsed log and use the shared definitions of
:mod:`tunesmith.plans.events` (events deduplicated by file and line, plays
are ``NextSong`` events, listeners are non-empty user ids, dates and hours
in UTC). Aggregations combine map-side before shuffling, and per-listener
timelines are cut into hourly buckets so one very active listener never
lands in a single task.

Each ``*_SQL`` constant states in DuckDB SQL what the analysis beside it
returns, over a view named ``log_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunesmith.functions.calendar import MS_PER_HOUR, epoch_ms_to_timestamp, utc_date, utc_hour, week_start
from tunesmith.functions.casts import numeric
from tunesmith.functions.text import platform, state_codes
from tunesmith.operators.timeline import running_count, time_bucket, with_previous
from tunesmith.operators.topk import top_k_per_group
from tunesmith.plans.events import (EVENTS_SQL, PLAYS_SQL, events, is_listener, is_play,
                                    listener_events, listener_plays, plays, repeated_listener_events)

TIMELINE_ORDER = ["ts", "log_file", "line_no"]

_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"
_HOUR = "CAST(hour(make_timestamp(ts * 1000)) AS INT)"
_LISTENER = "userId IS NOT NULL AND userId <> ''"


def daily_active_listeners(log: DataFrame) -> DataFrame:
    """Per UTC date with a play: distinct listeners who played, and plays (anonymous included)."""
    p = plays(log, ["userId", "ts"])
    listener = F.when(is_listener(), F.col("userId"))
    return p.groupBy(utc_date(F.col("ts")).alias("date")).agg(
        F.count_distinct(listener).alias("listeners"), F.count(F.lit(1)).alias("plays"))


DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DATE} AS date,
       COUNT(DISTINCT CASE WHEN {_LISTENER} THEN userId END) AS listeners,
       COUNT(*) AS plays
FROM ({PLAYS_SQL}) p GROUP BY 1
"""


def hourly_plays_by_level(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of day and level (as given on the play)."""
    p = plays(log, ["ts", "level"])
    return p.groupBy(utc_hour(F.col("ts")).alias("hour"), "level").agg(F.count(F.lit(1)).alias("plays"))


HOURLY_PLAYS_BY_LEVEL_SQL = f"""
SELECT {_HOUR} AS hour, level, COUNT(*) AS plays FROM ({PLAYS_SQL}) p GROUP BY 1, 2
"""


def listener_state_plays(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per state code of the location ('OR-WA' counts for both)."""
    p = plays(log, ["userId", "location"])
    exploded = p.select(F.explode(state_codes(F.col("location"))).alias("state"),
                        F.when(is_listener(), F.col("userId")).alias("listener"))
    return exploded.groupBy("state").agg(F.count(F.lit(1)).alias("plays"),
                                         F.count_distinct("listener").alias("listeners"))


LISTENER_STATE_PLAYS_SQL = f"""
WITH p AS (
  SELECT CASE WHEN {_LISTENER} THEN userId END AS listener,
         CASE WHEN location IS NOT NULL AND strpos(location, ', ') > 0
              THEN list_distinct(string_split(split_part(location, ', ', -1), '-'))
              ELSE [NULL] END AS codes
  FROM ({PLAYS_SQL}) x)
SELECT state, COUNT(*) AS plays, COUNT(DISTINCT listener) AS listeners
FROM (SELECT unnest(codes) AS state, listener FROM p) GROUP BY state
"""


def user_agent_platforms(log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per device platform read from the browser string."""
    p = plays(log, ["userId", "userAgent"])
    return p.groupBy(platform(F.col("userAgent")).alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(is_listener(), F.col("userId"))).alias("listeners"))


USER_AGENT_PLATFORMS_SQL = f"""
SELECT CASE WHEN userAgent IS NULL THEN 'Unknown'
            WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'iPad') THEN 'iPad'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS platform,
       COUNT(*) AS plays,
       COUNT(DISTINCT CASE WHEN {_LISTENER} THEN userId END) AS listeners
FROM ({PLAYS_SQL}) p GROUP BY 1
"""


def top_songs_per_user(log: DataFrame, k: int = 3) -> DataFrame:
    """Each listener's ``k`` most played (song, artist) pairs, ties by song then artist."""
    p = listener_plays(log, ["song", "artist"])
    counted = p.groupBy("userId", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("song").asc_nulls_first(), F.col("artist").asc_nulls_first()]
    ranked = top_k_per_group(counted, ["userId"], k, order)
    return ranked.select(F.col("userId").alias("user_id"), F.col("rank").cast("int"), "song",
                         "artist", "plays")


TOP_SONGS_PER_USER_SQL = f"""
SELECT user_id, rank, song, artist, plays FROM (
  SELECT userId AS user_id, song, artist, COUNT(*) AS plays,
         CAST(row_number() OVER (PARTITION BY userId ORDER BY COUNT(*) DESC,
              song ASC NULLS FIRST, artist ASC NULLS FIRST) AS INT) AS rank
  FROM ({PLAYS_SQL}) p WHERE {_LISTENER} GROUP BY userId, song, artist)
WHERE rank <= 3
"""


def repeat_plays_in_session(log: DataFrame) -> DataFrame:
    """(listener, session, song, artist) played at least twice, with the play count."""
    p = listener_plays(log, ["sessionId", "song", "artist"])
    counted = p.groupBy("userId", "sessionId", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counted.where(F.col("plays") >= 2).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "song", "artist", "plays")


REPEAT_PLAYS_IN_SESSION_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, song, artist, COUNT(*) AS plays
FROM ({PLAYS_SQL}) p WHERE {_LISTENER}
GROUP BY userId, sessionId, song, artist HAVING COUNT(*) >= 2
"""


def listening_time_per_user_day(log: DataFrame) -> DataFrame:
    """Seconds listened (sum of play lengths) and plays per listener and UTC date."""
    p = listener_plays(log, ["ts", "length"])
    return p.groupBy(F.col("userId").alias("user_id"), utc_date(F.col("ts")).alias("date")).agg(
        F.sum("length").alias("seconds"), F.count(F.lit(1)).alias("plays"))


LISTENING_TIME_PER_USER_DAY_SQL = f"""
SELECT userId AS user_id, {_DATE} AS date, SUM(length) AS seconds, COUNT(*) AS plays
FROM ({PLAYS_SQL}) p WHERE {_LISTENER} GROUP BY 1, 2
"""


def session_summary(log: DataFrame) -> DataFrame:
    """Per listener session: events, plays, distinct songs, listening seconds and time span."""
    e = listener_events(log, ["sessionId", "page", "song", "artist", "length", "ts"])
    play = is_play()
    return e.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_ts"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_ts"),
    )


SESSION_SUMMARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' THEN struct_pack(s := song, a := artist) END) AS distinct_songs,
       COALESCE(SUM(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds,
       make_timestamp(MIN(ts) * 1000) AS first_ts, make_timestamp(MAX(ts) * 1000) AS last_ts
FROM ({EVENTS_SQL}) e WHERE {_LISTENER} GROUP BY userId, sessionId
"""


def sessionize_by_gap(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions derived from event times alone: a new session after a gap over ``gap_minutes``.

    The previous event of each listener comes from :func:`with_previous`, so
    a listener's whole timeline is never sorted in one task.
    """
    e = listener_events(log, ["ts", "page"])
    bucket = time_bucket(F.col("ts"))
    with_prev = with_previous(e, ["userId"], TIMELINE_ORDER, [], bucket)
    starts = with_prev.withColumn(
        "_start", ~F.col("prev_exists") | ((F.col("ts") - F.col("prev_ts")) > F.lit(gap_minutes * 60_000)))
    numbered = running_count(starts, ["userId"], TIMELINE_ORDER, "_start", bucket, "session_no")
    return numbered.groupBy(F.col("userId").alias("user_id"), F.col("session_no").cast("int").alias("session_no")) \
        .agg(epoch_ms_to_timestamp(F.min("ts")).alias("start_ts"),
             epoch_ms_to_timestamp(F.max("ts")).alias("end_ts"),
             F.count(F.lit(1)).alias("events"),
             F.count_if(is_play()).alias("plays"))


SESSIONIZE_BY_GAP_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) x WHERE {_LISTENER}),
o AS (SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts, log_file, line_no) AS prev_ts FROM e),
s AS (SELECT *, SUM(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 30 * 60000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY userId ORDER BY ts, log_file, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM o)
SELECT userId AS user_id, CAST(session_no AS INT) AS session_no,
       make_timestamp(MIN(ts) * 1000) AS start_ts, make_timestamp(MAX(ts) * 1000) AS end_ts,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY 1, 2
"""


def user_level_history(log: DataFrame) -> DataFrame:
    """Each listener's runs of one level as rows valid from the run's first event to the next run's."""
    e = listener_events(log, ["ts", "level"])
    bucket = time_bucket(F.col("ts"))
    with_prev = with_previous(e, ["userId"], TIMELINE_ORDER, ["level"], bucket)
    run_starts = with_prev.where(~F.col("prev_exists") | ~F.col("level").eqNullSafe(F.col("prev_level"))) \
        .select("userId", "level", "ts", "log_file", "line_no")
    # Level changes are few per listener, so this window holds only the run starts.
    nxt = Window.partitionBy("userId").orderBy(*TIMELINE_ORDER)
    return run_starts.select(
        F.col("userId").alias("user_id"), "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(nxt)).alias("valid_to"))


USER_LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) x WHERE {_LISTENER}),
o AS (SELECT *, lag(level) OVER w AS prev_level, row_number() OVER w AS rn FROM e
      WINDOW w AS (PARTITION BY userId ORDER BY ts, log_file, line_no)),
r AS (SELECT * FROM o WHERE rn = 1 OR level IS DISTINCT FROM prev_level)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts, log_file, line_no) * 1000) AS valid_to
FROM r
"""


def weekly_cohort_retention(log: DataFrame) -> DataFrame:
    """Listeners of each first-play week (Monday start) who play again ``week_offset`` weeks later."""
    p = repeated_listener_events(log.where(is_play()), ["ts"])
    active = p.select("userId", week_start(utc_date(F.col("ts"))).alias("week")).distinct()
    cohorts = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "userId")
    offsets = joined.select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
                            "userId")
    counted = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("listeners"))
    return counted.join(sizes, "cohort_week").select("cohort_week", "week_offset", "listeners", "cohort_size")


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_DATE}) AS DATE) AS week
           FROM ({PLAYS_SQL}) p WHERE {_LISTENER}),
c AS (SELECT userId, MIN(week) AS cohort_week FROM a GROUP BY userId),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INT) AS week_offset,
       COUNT(*) AS listeners, s.cohort_size
FROM a JOIN c USING (userId) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""


def upgrade_conversion(log: DataFrame) -> DataFrame:
    """Per week: free listeners, how many of them submitted an upgrade that week, and the rate."""
    e = repeated_listener_events(log, ["ts", "level", "page"])
    per_user = e.groupBy("userId", week_start(utc_date(F.col("ts"))).alias("week")).agg(
        F.max((F.col("level") == F.lit("free")).cast("int")).alias("free"),
        F.max((F.col("page") == F.lit("Submit Upgrade")).cast("int")).alias("upgrade"))
    free = per_user.where(F.col("free") == 1)
    weekly = free.groupBy("week").agg(F.count(F.lit(1)).alias("free_listeners"),
                                      F.sum(F.coalesce("upgrade", F.lit(0))).cast("long").alias("upgraded"))
    return weekly.withColumn("rate", F.col("upgraded") / F.col("free_listeners"))


UPGRADE_CONVERSION_SQL = f"""
WITH u AS (SELECT userId, CAST(date_trunc('week', {_DATE}) AS DATE) AS week,
                  MAX(CASE WHEN level = 'free' THEN 1 ELSE 0 END) AS free,
                  MAX(CASE WHEN page = 'Submit Upgrade' THEN 1 ELSE 0 END) AS upgrade
           FROM ({EVENTS_SQL}) e WHERE {_LISTENER} GROUP BY 1, 2)
SELECT week, COUNT(*) AS free_listeners, CAST(SUM(upgrade) AS BIGINT) AS upgraded,
       SUM(upgrade) / COUNT(*) AS rate
FROM u WHERE free = 1 GROUP BY week
"""


def weekly_song_chart(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played songs of each week (from Monday, UTC), and how each did in earlier charts.

    A song is an (artist, song) pair. Ties go by song, then artist. Only the
    charts, ``k`` rows a week, are followed over time.
    """
    played = plays(log, ["song", "artist", "ts"]).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    counted = played.groupBy(week_start(utc_date(F.col("ts"))).alias("week"), "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.col("plays").desc(), "song", "artist"))
    charts = counted.withColumn("rank", rank).where(F.col("rank") <= k)
    history = Window.partitionBy("song", "artist").orderBy("week")
    week_before = F.lag("week").over(history) == F.date_sub("week", 7)
    return charts.select("week", "rank", "song", "artist", "plays",
                         F.when(week_before, F.lag("rank").over(history)).alias("previous_rank"),
                         F.min("rank").over(history).alias("best_rank"),
                         F.row_number().over(history).alias("weeks_on_chart"))


WEEKLY_SONG_CHART_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week, song, artist, COUNT(*) AS plays
           FROM ({PLAYS_SQL}) p WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY plays DESC, song, artist) AS rank FROM c
           QUALIFY rank <= 100)
SELECT week, rank, song, artist, plays,
       (SELECT b.rank FROM r b WHERE b.song = r.song AND b.artist = r.artist AND b.week = r.week - 7) AS previous_rank,
       (SELECT MIN(b.rank) FROM r b WHERE b.song = r.song AND b.artist = r.artist AND b.week <= r.week) AS best_rank,
       (SELECT COUNT(*) FROM r b WHERE b.song = r.song AND b.artist = r.artist AND b.week <= r.week) AS weeks_on_chart
FROM r
"""


CUBE = ["week", "artist", "level"]


def dashboard_cube(log: DataFrame) -> DataFrame:
    """Plays, listeners and seconds for every combination of week (from Monday, UTC), artist and level.

    ``detail`` names the columns a row is for, such as ``week+level``; the
    others are null there. ``all`` is the row over all plays. Plays are first added up per
    listener, so the eight groupings multiply those rows and not the log.
    """
    played = plays(log, ["ts", "artist", "level", "userId", "length"])
    week = week_start(utc_date(F.col("ts"))).alias("week")
    per_listener = played.groupBy(week, "artist", "level", "userId") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("s"))
    subsets = [[c for k, c in enumerate(CUBE) if i >> k & 1] for i in range(1 << len(CUBE))]
    used = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    totals = per_listener.groupingSets([[*s, "userId"] for s in subsets], *CUBE, "userId") \
        .agg(used.alias("detail"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    return totals.groupBy(F.when(F.col("detail") == "", "all").otherwise(F.col("detail")).alias("detail"), *CUBE).agg(
        F.sum("n").alias("plays"), F.count(F.when(is_listener(), 1)).alias("listeners"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("seconds"))


DASHBOARD_CUBE_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week, artist, level, userId, length
           FROM ({PLAYS_SQL}) x)
SELECT CASE GROUPING(week, artist, level) WHEN 0 THEN 'week+artist+level' WHEN 1 THEN 'week+artist' WHEN 2 THEN 'week+level'
            WHEN 3 THEN 'week' WHEN 4 THEN 'artist+level' WHEN 5 THEN 'artist' WHEN 6 THEN 'level' ELSE 'all' END AS detail,
       week, artist, level, COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN {_LISTENER} THEN userId END) AS listeners,
       COALESCE(SUM(length), 0) AS seconds
FROM p GROUP BY CUBE (week, artist, level) HAVING COUNT(*) > 0
"""


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """For each UTC hour in which a play starts: the most plays running at one moment, and when that was first.

    A play runs from its start until its length, in whole milliseconds, is
    over. Starts and ends are added up per millisecond before they are put in order, so an
    hour's window is bounded by the clock, however many plays it has.
    """
    millis = F.floor(numeric(F.col("length"), 20, 5) * 1000).cast("long")
    runs = plays(log, ["ts", "length"]).select("ts", millis.alias("ms")).where(F.col("ms") >= 1)
    # The first moment of an hour counts too: plays that began earlier may be most then.
    moment = lambda at, change, starts: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    moments = runs.select(F.inline(F.array(
        moment(F.col("ts"), 1, 1), moment(F.col("ts") + F.col("ms"), -1, 0),
        moment(F.floor(F.col("ts") / MS_PER_HOUR) * MS_PER_HOUR, 0, 0))))
    changes = moments.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))\
        .withColumn("h", F.floor(F.col("at") / MS_PER_HOUR))
    # One row an hour: how many plays run when it begins.
    earlier = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("h").agg(F.sum("change").alias("change")) \
        .select("h", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("h").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("running", F.sum("change").over(within)).groupBy("h").agg(
        F.sum("starts").alias("starts"), F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak"))
    return running.where(F.col("starts") > 0).join(carried, "h").select(
        epoch_ms_to_timestamp(F.col("h") * MS_PER_HOUR).alias("hour"), "starts",
        (F.col("peak.running") + F.col("carried")).alias("peak"), epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_at"))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS (SELECT ts AS a, ts + CAST(floor(CAST(length AS DECIMAL(18,5)) * 1000) AS BIGINT) AS b FROM ({PLAYS_SQL}) x
           WHERE CAST(length AS DECIMAL(18,5)) >= 0.001),
     h AS (SELECT a // 3600000 AS h, COUNT(*) AS starts FROM p GROUP BY 1),
     m AS (SELECT a AS t FROM p UNION SELECT h * 3600000 FROM h),
     r AS (SELECT t, COUNT(p.a) AS n FROM m LEFT JOIN p ON p.a <= t AND p.b > t GROUP BY t)
SELECT make_timestamp(h * 3600000000) AS hour, starts, n AS peak, make_timestamp(t * 1000) AS peak_at
FROM h JOIN r ON t // 3600000 = h QUALIFY row_number() OVER (PARTITION BY h ORDER BY n DESC, t) = 1
"""
