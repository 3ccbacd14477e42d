"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the vertex state as a DataFrame and run each round as a
join plus an aggregation. Every few rounds the state is checkpointed to the
cluster's reliable checkpoint folder, which keeps plans short and lets a
round be recomputed after an executor is lost.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.session import cut_lineage


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank of every vertex that has an edge.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``; self-loops are
    ordinary edges. A vertex passes ``damping`` of its rank along its
    out-edges in proportion to weight; vertices without out-edges spread theirs
    evenly over all vertices. Ranks sum to 1. Returns ``vertex``, ``rank``.

    With uniform teleport and uniform spreading of dangling rank, the PageRank
    vector is the solution of ``x = (1 - d) / n + d * P'x`` (dangling rows of
    ``P`` left empty) scaled to sum 1. Each round is therefore one join and
    one aggregation, with no per-round scalar. Iterates until no value moves
    by ``tol`` or more over ``check_every`` rounds, which any damping below 1
    reaches.

    The sum of the values converges slowest, by the damping alone. It is known
    from the equation, though, so the start and every check scale the values
    to it. What is left fades as fast as ranks mix in the graph.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be from 0 to below 1, not {damping}")
    e = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    e = cut_lineage(e)
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = cut_lineage(e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p")))

    ends = e.select(F.col("src").alias("vertex"), F.lit(1).alias("gives"), F.lit(0).alias("takes")) \
        .union(e.select("dst", F.lit(0), F.lit(1)))
    vertices = cut_lineage(ends.groupBy("vertex").agg(F.max("gives").alias("gives"), F.max("takes").alias("takes")))
    n, taking = vertices.agg(F.count(F.lit(1)), F.sum("takes")).first()
    if n == 0:
        return vertices.select("vertex", F.lit(0.0).alias("rank"))

    base = (1.0 - damping) / n
    # A vertex without in-edges has the value base. The values x of the others fulfil
    # sum(x) - damping * sum(x of those with out-edges) = due.
    due = (1.0 - damping) * (1.0 - (n - taking) * base)

    def scaled(x: DataFrame) -> DataFrame:
        kept = x.join(vertices, x["dst"] == vertices["vertex"]) \
            .agg(F.sum(F.col("x") * (1 - F.lit(damping) * F.col("gives")))).first()[0]
        return x.select("dst", (F.col("x") * F.lit(due / kept)).alias("x"))

    x = prev = scaled(vertices.where("takes = 1").select(F.col("vertex").alias("dst"), F.lit(1.0 / n).alias("x")))
    for done in itertools.count(1):
        sources = x.select(F.col("dst").alias("src"), "x")
        x = norm.join(sources, "src", "left").groupBy("dst") \
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.coalesce("x", F.lit(base)))).alias("x"))
        if done % check_every:
            continue
        # The rounds in between run as one job; the checkpoint keeps the next plan short.
        x = scaled(cut_lineage(x))
        change = x.alias("a").join(prev.alias("b"), "dst").agg(F.max(F.abs(F.col("a.x") - F.col("b.x")))).first()[0]
        prev = x
        if change < tol:
            break
    x = cut_lineage(vertices.join(x, vertices["vertex"] == x["dst"], "left")
                    .select("vertex", F.coalesce("x", F.lit(base)).alias("x")))
    total = x.agg(F.sum("x")).first()[0]
    return x.select("vertex", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id reachable from it.

    ``edges`` has ``src`` and ``dst`` and is read as undirected. Returns
    ``vertex``, ``component``.

    Alternates two steps that keep what is connected connected. Large star: a
    vertex ties each of its larger neighbours to the smallest vertex it knows.
    Small star: it does so with its smaller neighbours and itself. Trees grow
    flat in a number of rounds that follows the logarithm of the longest path.
    When a round changes no edge, every vertex is tied to the smallest of its
    component and to nothing else.
    """
    edges = cut_lineage(edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    ties = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    before = None
    while True:
        ties = cut_lineage(_small_star(_large_star(ties)))
        # The set of ties by its size and a combined hash.
        now = tuple(ties.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())
        if now == before:
            break
        before = now
    vertices = edges.select(F.col("src").alias("vertex")).union(edges.select("dst")).distinct()
    return vertices.join(ties, vertices["vertex"] == ties["src"], "left") \
        .select("vertex", F.coalesce("dst", "vertex").alias("component"))


def _large_star(ties: DataFrame) -> DataFrame:
    """Ties (larger, smaller) after each vertex has passed its larger neighbours to the smallest it knows."""
    both = ties.union(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.where("dst > src").join(lowest, "src") \
        .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(ties: DataFrame) -> DataFrame:
    """Ties (larger, smaller) after each vertex has passed its smaller neighbours to the smallest of them."""
    lowest = ties.groupBy("src").agg(F.min("dst").alias("low"))
    return ties.join(lowest, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst")) \
        .union(lowest).distinct()
