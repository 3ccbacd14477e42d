"""Shards of a corpus by a weighted hash tree of regions, racks and shards.

A document descends the tree. At each node every child draws a number from
the hash of the document and the child's name, scaled by the child's weight
(the sum of its shards' weights), and the best draw wins. A child's draw
depends on nothing but its own weight, so a change of weight moves documents
only into or out of that child: other subtrees keep what they have.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.numbering import number_rows

#: A tree: names of inner nodes to their children; a shard is its number and a weight.
Tree = Mapping[str, "Tree | tuple[int, float]"]


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> dict:
    """Shards of equal weight, ``per_rack`` to a rack and ``racks`` to a region.

    The tree for one shard more differs in the subtree that gets it; with full
    racks and regions that is a region of its own, so documents move only there.
    """
    tree: dict = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[f"shard{shard}"] = (shard, 1.0)
    return tree


def weight(node) -> float:
    return float(node[1]) if isinstance(node, tuple) else sum(weight(child) for child in node.values())


def draw(key: Column, path: str, share: float) -> Column:
    """A child's draw for a document: exponential with the child's weight as its rate; the smallest wins."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    return -F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(share)


def tree_shard(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that ``key`` reaches in ``tree``; children of weight 0 get nothing."""
    children = [(f"{path}/{name}", node) for name, node in sorted(tree.items()) if weight(node) > 0]
    leaves = [F.lit(node[0]) if isinstance(node, tuple) else tree_shard(key, node, at) for at, node in children]
    if len(children) == 1:
        return leaves[0]
    # Ties between draws go to the child that comes first by name.
    best = F.array_min(F.array(*(F.struct(draw(key, at, weight(node)).alias("draw"), F.lit(k).alias("child"))
                                 for k, (at, node) in enumerate(children))))["child"]
    return reduce(lambda rest, k: F.when(best == k, leaves[k]).otherwise(rest), range(1, len(leaves)), leaves[0])


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """The shard of every document and its place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard``,
    ``slot`` (from 0, without gaps in a shard) and ``grown_shard`` (its shard in
    the tree ``grown``, else null). The shard depends on ``doc_id`` and the tree
    alone; rows with the same ``doc_id``, null included, share a shard. A null
    text has no bytes. An empty table gives an empty result.

    A shard holds a fixed share of all rows, so its rows are numbered in parts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                         F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")) \
        .withColumn("shard", tree_shard(F.col("doc_id"), tree)) \
        .withColumn("grown_shard", tree_shard(F.col("doc_id"), grown) if grown else F.lit(None).cast("int"))
    return number_rows(placed, "shard", ["doc_id", "text_crc32", "size"], docs.count(), "slot") \
        .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
