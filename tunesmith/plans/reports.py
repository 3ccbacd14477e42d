"""Analyses on the lake star: plays per listener, top artists, song ranking, trends.

They run on the lake fact because it credits each play once (or once per
exactly matching song); the warehouse fact credits a play to every song by
the artist, which makes song counts meaningless. Date ranges are half-open,
``[start, end)``; when the fact is read from its folder, the range also
bounds the ``year`` and ``month`` partitions so only those folders are read.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunesmith.functions.calendar import period_start
from tunesmith.operators.topk import competition_rank, top_k


def in_range(start: dt.date, end: dt.date) -> Column:
    """start_time in [start, end), plus the year/month bounds that prune partitions."""
    cond = (F.col("start_time") >= F.lit(start)) & (F.col("start_time") < F.lit(end))
    first = start.year * 12 + start.month - 1
    last_day = end - dt.timedelta(days=1)
    last = last_day.year * 12 + last_day.month - 1
    ym = F.col("year") * 12 + F.col("month") - 1
    return cond & (ym >= F.lit(first)) & (ym <= F.lit(last))


def plays_per_user(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows per listener with start_time in the range (every fact row counts)."""
    return fact.where(in_range(start, end)).groupBy("user_id").agg(F.count(F.lit(1)).alias("plays"))


def top_artists(fact: DataFrame, artists: DataFrame, start: dt.date, end: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` most played artist ids in the range, ties by id, ranked 1..k, with names."""
    counted = fact.where(in_range(start, end) & F.col("artist_id").isNotNull()) \
        .groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist_id").asc()]
    best = top_k(counted, k, order)
    named = best.join(artists.select("artist_id", "name"), "artist_id", "left")
    return named.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "artist_id", "name", "plays")


def song_ranking(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played song ids (ties by id), competition-ranked, with titles."""
    counted = fact.where(F.col("song_id").isNotNull()).groupBy("song_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    best = top_k(counted, k, [F.col("plays").desc(), F.col("song_id").asc()])
    ranked = competition_rank(best, [F.col("plays").desc()])
    titled = ranked.join(songs.select("song_id", "title"), "song_id", "left")
    return titled.select("song_id", F.col("rank").cast("int"), "title", "plays")


def play_trends(fact: DataFrame, period: str = "week", by: str = "user_id") -> DataFrame:
    """Fact rows per period (day, week from Monday, or month) and listener or artist."""
    if by not in ("user_id", "artist_id"):
        raise ValueError(f"by must be 'user_id' or 'artist_id', not {by!r}")
    return fact.groupBy(period_start(F.col("start_time"), period).alias("period_start"),
                        F.col(by).cast("string").alias("group_value")) \
        .agg(F.count(F.lit(1)).alias("plays"))


def artist_royalty_statement(fact: DataFrame, artists: DataFrame, pool: str | Decimal = "100000.00") -> DataFrame:
    """Each month's ``pool`` split among the artists played in it, by their fact rows.

    Parts are cut to whole cents. The cents left over go, one each, to the
    artists who lost most by that, ties by id, so that a month's amounts add
    up to the pool. Amounts are decimals throughout. A month's window
    holds one row an artist, not their plays.
    """
    cents = int(Decimal(pool) * 100)
    if cents < 0 or cents != Decimal(pool) * 100:
        raise ValueError(f"the pool must be an amount with two decimals, not {pool!r}")
    month = Window.partitionBy("year", "month")
    counted = fact.where(F.col("artist_id").isNotNull()).groupBy("year", "month", "artist_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    share = counted.withColumn("all_plays", F.sum("plays").over(month)) \
        .withColumn("part", F.lit(cents).cast("decimal(19,0)") * F.col("plays").cast("decimal(19,0)")) \
        .withColumns({"whole": F.expr("part div all_plays"), "cut": F.expr("part % all_plays")})
    left_over = F.lit(cents) - F.sum("whole").over(month)
    place = F.row_number().over(month.orderBy(F.col("cut").desc(), "artist_id"))
    paid = share.withColumn("cents", F.col("whole") + (place <= left_over).cast("long"))
    return paid.join(artists.select("artist_id", "name"), "artist_id", "left").select(
        "year", "month", "artist_id", "name", "plays",
        (F.col("cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)").alias("amount"))
