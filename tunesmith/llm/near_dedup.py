"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

Two fingerprints of 64 bits that differ in at most 4 differ in at most one bit
in one of their four quarters. Each quarter has a vantage-point tree over its
65,536 possible values: a node splits them by their Hamming distance to a
vantage value, and its leaves are the shards of the search. A fingerprint
lives in the shard of its quarter and also visits those that lie within one
bit of it; the triangle inequality prunes all others. Shards compare what
they hold on all 64 bits, so every pair is found and none is wrong.

Only fingerprints that differ are compared, and a shard reports links that
join what belongs together instead of all pairs. Groups are the connected
components of the links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.text import doc_texts, ragged, text_key
from tunesmith.operators.graph import connected_components
from tunesmith.session import new_run_folder

SEED = 42
QUARTERS, QUARTER_BITS = 4, 16
#: Fingerprints that a shard aims at, and the most that live in one task of a shard.
SHARD_ROWS, TASK_ROWS = 2048, 8192
#: Shards of one tree grow beyond ``SHARD_ROWS`` instead of becoming more than so many.
MOST_SHARDS = 8192


def simhash(words: list[bytes], width: int) -> int:
    """The fingerprint of a text: bit k is set if it is set in over half of its shingles' hashes."""
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < width:
        return digest(b" ".join(words), SEED)
    shingles = zip(*(words[k:] for k in range(width)))
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a signed long) and ``text_key`` of every document.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text of fewer than ``width`` words is one shingle, one without words
    has fingerprint 0; a null text has no words.
    """

    def digest(batches):
        for batch in batches:
            found = np.array([simhash(text.encode().lower().split(), width)
                              for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64)), batch.column("text_key")],
                                             ["doc_id", "fingerprint", "text_key"])

    return doc_texts(docs).withColumn("text_key", text_key()).mapInArrow(digest, "doc_id long, fingerprint long, text_key long")


def vantage_tree(weights: np.ndarray, shard_rows: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves of a tree over the values that occur; ``weights`` counts the fingerprints of each.

    Returns the home leaf of each value, and pairs of a value and a later leaf
    that may hold values one bit away from it. Two neighbours in different
    leaves thus meet in the later one.
    """
    present = np.flatnonzero(weights)
    home = np.full(len(weights), -1, np.int32)
    visits: list[tuple[np.ndarray, int]] = []
    stack, leaves = ([(present, present)] if len(present) else []), 0
    while stack:
        members, guests = stack.pop()
        if len(members) == 1 or weights[members].sum() <= shard_rows:
            home[members] = leaves
            visits.append((guests, leaves))
            leaves += 1
            continue
        vantage = members[np.argmax(weights[members])]
        far = np.bitwise_count(members ^ vantage)
        mass = np.cumsum(np.bincount(far, weights[members]))
        radius = min(int(np.searchsorted(mass, mass[-1] / 2)), int(far.max()) - 1)
        apart = np.bitwise_count(guests ^ vantage).astype(np.int64)
        stack += [(members[far > radius], guests[apart + 1 > radius]), (members[far <= radius], guests[apart - 1 <= radius])]
    value = np.concatenate([g for g, _ in visits] or [present])
    leaf = np.repeat([leaf for _, leaf in visits], [len(g) for g, _ in visits]).astype(np.int32)
    # The bounds let some pass in vain: keep those with a neighbour there.
    near = leaf > home[value]
    value, leaf = value[near], leaf[near]
    near = np.zeros(len(value), bool)
    for bit in range(QUARTER_BITS):
        near |= home[value ^ (1 << bit)] == leaf
    return home, value[near], leaf[near]


def shard_routes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each quarter's value (numbered through), where its list of tasks starts and ends, and the lists.

    A task is coded as ``2 * task``, plus 1 where the value is at home. A shard
    with more than ``TASK_ROWS`` fingerprints has several tasks; its list entry
    is repeated for each, and a row is at home in one of them.
    """
    quarter = [F.struct(F.lit(k).alias("quarter"), F.shiftrightunsigned("fingerprint", QUARTER_BITS * k)
                        .bitwiseAND(F.lit((1 << QUARTER_BITS) - 1)).alias("value")) for k in range(QUARTERS)]
    # At most 4 x 65,536 rows, at any number of documents.
    counts = rows.select(F.explode(F.array(*quarter)).alias("q")).groupBy("q.quarter", "q.value").count().toArrow()
    weights = np.zeros((QUARTERS, 1 << QUARTER_BITS), np.int64)
    weights[counts["quarter"].to_numpy(), counts["value"].to_numpy()] = counts["count"].to_numpy()
    keys, codes, tasks = [], [], 0
    for k, own in enumerate(weights):
        home, value, leaf = vantage_tree(own, max(SHARD_ROWS, own.sum() / MOST_SHARDS))
        living = np.flatnonzero(home >= 0)
        size = np.bincount(home[living], own[living])
        split = np.maximum(1, np.ceil(size / TASK_ROWS)).astype(np.int64)
        first = tasks + np.cumsum(split) - split
        for values, leaves, at_home in ((living, home[living], 1), (value, leaf, 0)):
            keys.append(np.repeat(values + (k << QUARTER_BITS), split[leaves]))
            codes.append(2 * ragged(first[leaves], split[leaves]) + at_home)
        tasks += int(split.sum())
    key, code = np.concatenate(keys), np.concatenate(codes)
    order = np.argsort(key, kind="stable")
    return np.searchsorted(key[order], np.arange((QUARTERS << QUARTER_BITS) + 1)), code[order], np.array(tasks)


def links_in_shard(fingerprints: np.ndarray, at_home: np.ndarray, distance: int) -> tuple[list[int], list[int]]:
    """Pairs of rows within ``distance`` bits that connect all rows with a path of such pairs over rows at home.

    Fewer pairs than rows, however many are alike.
    """
    group = np.arange(len(fingerprints))
    left: list[int] = []
    right: list[int] = []
    homes = np.flatnonzero(at_home)
    step = max(1, (1 << 21) // len(fingerprints))
    for k in range(0, len(homes), step):
        near = np.bitwise_count(fingerprints[homes[k:k + step], None] ^ fingerprints[None, :]) <= distance
        for i in np.flatnonzero(near.sum(axis=1) > 1).tolist():
            row, others = homes[k + i], np.flatnonzero(near[i])
            groups, one = np.unique(group[others], return_index=True)
            if len(groups) > 1:
                new = groups != group[row]
                right += others[one[new]].tolist()
                left += [int(row)] * int(new.sum())
                group[np.isin(group, groups)] = group[row]
    return left, right


def fingerprint_links(rows: DataFrame, distance: int = 4) -> DataFrame:
    """``src`` and ``dst``: links between the ``node`` ids of different fingerprints.

    ``rows`` has each ``fingerprint`` once, with a ``node``, and is read twice.
    Fingerprints are in one group if links of at most ``distance`` bits (4 or
    fewer) lead from one to the other.
    """
    if distance > QUARTERS:
        raise ValueError(f"the search finds pairs of at most {QUARTERS} differing bits")
    routes = rows.sparkSession.sparkContext.broadcast(shard_routes(rows))

    def route(batches):
        starts, codes, _ = routes.value
        for batch in batches:
            found = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k in range(QUARTERS):
                value = (found >> np.uint64(QUARTER_BITS * k) & np.uint64((1 << QUARTER_BITS) - 1)).astype(np.int64)
                value += k << QUARTER_BITS
                many = starts[value + 1] - starts[value]
                code, row = codes[ragged(starts[value], many)], np.repeat(np.arange(len(found)), many)
                task, home = code >> 1, (code & 1).astype(bool)
                # A row is at home in one task of its shard: the n-th of the m that are listed for it.
                m = np.bincount(row[home], minlength=len(found))
                nth = np.cumsum(home) - 1 - np.repeat(np.cumsum(m) - m, many)
                own = home & (nth == (found % np.maximum(m, 1).astype(np.uint64)).astype(np.int64)[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(task.astype(np.int32)), pa.array(own), batch.column("fingerprint").take(pa.array(row)),
                     batch.column("node").take(pa.array(row))], ["task", "own", "fingerprint", "node"])

    def link(batches):
        held: list[tuple[np.ndarray, ...]] = []

        def solved():
            own, found, node = (np.concatenate(column) for column in zip(*held))
            left, right = links_in_shard(found, own, distance)
            return node[left], node[right]

        done, last = [], None
        for batch in batches:
            task = batch.column("task").to_numpy()
            columns = (batch.column("own").to_numpy(zero_copy_only=False),
                       batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("node").to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and task[a] != last:
                    done.append(solved())
                    held.clear()
                held.append(tuple(c[a:b] for c in columns))
                last = task[a]
            if done:
                yield pairs(done)
                done.clear()
        if held:
            yield pairs([solved()])

    def pairs(done):
        src, dst = (np.concatenate(side) for side in zip(*done))
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    routed = rows.select("fingerprint", "node").mapInArrow(
        route, "task int, own boolean, fingerprint long, node long")
    return routed.repartition("task").sortWithinPartitions("task").mapInArrow(link, "src long, dst long").distinct()


def group_fingerprints(nodes: DataFrame, distance: int) -> DataFrame:
    """``fingerprint`` and the smallest ``node`` that links lead to (``component_id``); ``nodes`` has each fingerprint once."""
    groups = connected_components(fingerprint_links(nodes, distance))
    return nodes.join(groups, nodes["node"] == groups["vertex"], "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))


def near_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The group of near duplicates of every document.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``: the
    smallest ``doc_id`` that links of at most ``distance`` differing bits lead
    to, the document itself included. Documents without words are alike. Rows
    without ``doc_id`` get the group of their fingerprint if a document has the
    same one, else null. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-groups")
    fingerprints(docs, width).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    # Of equal fingerprints one is searched, under the smallest id of its documents.
    found.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")) \
        .write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    return found.join(group_fingerprints(nodes, distance), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, that of the smallest ``doc_id``.

    Rows are told apart by id and text, so a document that shares its id with a
    copy stays. Of a group without any ``doc_id`` one text stays. Rows that are
    alike in id and text stay together; :mod:`exact_dedup` leaves one of them.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-copies")
    fingerprints(docs, width).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    found.groupBy("fingerprint").agg(F.min("fingerprint").alias("node")).write.parquet(f"{folder}/nodes")
    groups = found.join(group_fingerprints(spark.read.parquet(f"{folder}/nodes"), distance), "fingerprint")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    groups.select("component_id", row.alias("row")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    stay = groups.groupBy("component_id").agg(F.min("row").alias("stays"))
    copies = groups.join(stay, "component_id").where(~F.col("row").eqNullSafe(F.col("stays"))).select("row.doc_id", "row.text_key").distinct()
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"]) & (text_key(docs["text"]) == copies["text_key"]), "left_anti")
