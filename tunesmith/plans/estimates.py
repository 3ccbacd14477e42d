"""Approximate answers with bounded memory, and sampling.

* distinct listeners per artist with HLL sketches,
* quantiles of plays per session with Greenwald-Khanna summaries,
* the most played songs with Misra-Gries summaries (:mod:`operators.sketches`),
* a Bernoulli sample of plays that keeps the same fraction in every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.operators.dedup import smallest_record
from tunesmith.operators.sketches import heavy_hitters
from tunesmith.operators.topk import top_k
from tunesmith.plans.events import is_play, listener_events, plays, repeated_listener_events

QUANTILES = (0.5, 0.9, 0.99)


def approx_listeners_per_artist(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners of every artist played by a listener.

    Uses mergeable HLL sketches with 2**lg_k buckets. A sketch stays an exact
    list of hashed ids while the set is small and becomes a fixed-size
    register array (16 KiB at the default) when it grows, so memory per
    artist is bounded and small artists are counted exactly; large counts
    have a relative standard error of about 0.8%.
    """
    p = repeated_listener_events(log.where(is_play()), ["artist"])
    sketch = F.hll_sketch_agg("userId", lg_k)
    return p.where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("listeners_est"))


def session_lengths(log: DataFrame) -> DataFrame:
    """Per listener session: plays (0 allowed) and the level of its first event by time."""
    e = listener_events(log, ["sessionId", "ts", "level", "page"])
    counted = e.groupBy("userId", "sessionId").agg(F.count_if(is_play()).alias("plays"))
    first = smallest_record(e.select("userId", "sessionId", "ts", "log_file", "line_no", "level"),
                            ["userId", "sessionId"], ["ts", "log_file", "line_no"], ["level"])
    return counted.join(first.select("userId", "sessionId", "level"), ["userId", "sessionId"])


def approx_session_length_quantiles(log: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of plays per session for each level (rank error about 1/accuracy)."""
    s = session_lengths(log)
    qs = F.percentile_approx(F.col("plays").cast("double"), list(quantiles), accuracy)
    per_level = s.groupBy("level").agg(qs.alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"),
                         F.col("values").alias("value"))
    return per_level.select("level", F.explode(pairs).alias("p")) \
        .select("level", F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value"))


def approx_top_songs(log: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """The ``k`` (song, artist) pairs with the highest estimated plays.

    Estimates undercount by at most N / (capacity + 1) plays, N being all plays.
    """
    p = plays(log, ["song", "artist"])
    est = heavy_hitters(p, ["song", "artist"], capacity)
    best = top_k(est, k, [F.col("count_est").desc(), F.col("song").asc_nulls_first(),
                          F.col("artist").asc_nulls_first()])
    return best.select("song", "artist", F.col("count_est").alias("plays_est"))


def stratified_play_sample(log: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each play kept independently with probability ``fraction``, the same in every level.

    The draw is a hash of (seed, log file, line), so it does not depend on
    partitioning and a rerun with the same seed keeps the same plays.
    """
    p = plays(log, [c for c in log.columns if c not in ("log_file", "line_no")])
    h = F.xxhash64(F.lit(seed), F.col("log_file"), F.col("line_no"))
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return p.where(u < F.lit(fraction)).select(*log.columns)
