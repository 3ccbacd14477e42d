"""Conversations brought back to turns that alternate, with the cheapest edits.

A repaired conversation is empty, or one optional system turn followed by
pairs of a user and an assistant turn. Rows can be kept (free), given the role
that fits (3) or deleted (4), and empty turns inserted (3); keeping a turn that
breaks off costs 3 more, and blank and repeated turns have to go.

What the edits of a stretch of rows cost depends only on the turn before it,
so a stretch is a small matrix: for each kind of turn before and after it, the
least cost and the edits that reach it. Stretches are joined by a min-plus
product. Conversations look much alike, so their rows are written as symbols
and compressed by Re-Pair: the most frequent pair of neighbours becomes a
symbol of its own, again and again. Each such rule's matrix is computed once,
from those of its two parts, for all conversations that a task sees.

Edits are found from roles and faults alone; texts are sorted once, to apply
the edits to them. Both steps read a conversation as a stream, so that no
conversation has to fit into memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, BROKEN_OFF_COST = 3, 4, 3, 3
INITIALS = "sua"
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: What stands before a place: nothing, the system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What a turn of each kind leads to; system turns only open a conversation.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The one kind of turn that can be inserted, or made of another, at each place.
FITTING = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}

#: A pair becomes a rule only if it makes up so large a part of all symbols; this bounds the rounds.
LEAST_SHARE = 1 / 512

RESULT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


# ---------------------------------------------------------------- matrices
# A way from one state to another is (cost, rank, edits). The edits of a longer stretch are a rope:
# the pair of those of its parts. Ways that start alike differ before either ends, so their order in
# ASCII follows from that of their parts, and ranks stand for it: no rope is ever compared.

def ranked(ways: dict[int, tuple]) -> list[tuple | None]:
    """One row of a matrix from ``{state after: (cost, sort key, edits)}``."""
    rank = {after: k for k, after in enumerate(sorted(ways, key=lambda after: ways[after][1]))}
    return [(ways[s][0], rank[s], ways[s][2]) if s in ways else None for s in STATES]


def symbol_matrix(symbol: int) -> list[list[tuple | None]]:
    """The cheapest edits of one row from each state to each other, turns inserted before it included."""
    role, fault = divmod(symbol, 4)
    matrix = []
    for state in STATES:
        ways: dict[int, tuple] = {}
        for inserted in range(3):  # after two the states repeat
            edits = [(state, DELETE_COST, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                extra = BROKEN_OFF_COST if fault == TRUNCATED else 0
                edits.append((AFTER[FITTING[state]][state], REROLE_COST + extra, REROLE))
                if role < len(INITIALS) and state in AFTER[INITIALS[role]]:
                    edits.append((AFTER[INITIALS[role]][state], extra, KEEP))
            for after, cost, edit in edits:
                text = INSERT * inserted + edit
                ways[after] = min(ways.get(after, (np.inf,)), (INSERT_COST * inserted + cost, text, text))
            state = AFTER[FITTING[state]][state]
        matrix.append(ranked(ways))
    return matrix


def then(row: list[tuple | None], matrix: list[list[tuple | None]]) -> list[tuple | None]:
    """A row of a min-plus product: the ways of ``row`` continued by those of ``matrix``."""
    ways = {}
    for after in STATES:
        found = [(way[0] + onward[after][0], (way[1], onward[after][1]), (way[2], onward[after][2]))
                 for way, onward in zip(row, matrix) if way and onward[after]]
        if found:
            ways[after] = min(found, key=lambda way: way[:2])
    return ranked(ways)


def spelled_out(rope) -> str:
    todo, parts = [rope], []
    while todo:
        top = todo.pop()
        if isinstance(top, tuple):
            todo += (top[1], top[0])
        else:
            parts.append(top)
    return "".join(parts)


def compress(sequences: list[bytes]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair over all sequences: the rules (symbol 16 + k stands for the k-th pair) and what is left of each."""
    joined = np.frombuffer(b"\xff".join(sequences), np.uint8).astype(np.int64)
    joined[joined == 0xFF] = -1  # between sequences
    rules: list[tuple[int, int]] = []
    while len(joined) > 1:
        left, right = joined[:-1], joined[1:]
        found, counts = np.unique((left << 32 | right)[(left >= 0) & (right >= 0)], return_counts=True)
        if not len(found) or counts.max() < max(2, LEAST_SHARE * len(joined)):
            break
        a, b = divmod(int(found[counts.argmax()]), 1 << 32)
        at = np.flatnonzero((left == a) & (right == b))
        if a == b:  # of overlapping pairs every second one
            run = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
            first = np.flatnonzero(np.diff(run, prepend=-1))
            at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
        joined[at] = 16 + len(rules)
        joined = np.delete(joined, at + 1)
        rules.append((a, b))
    return rules, np.split(joined[joined >= 0], np.flatnonzero(joined < 0) - np.arange(len(sequences) - 1))


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits of every sequence of row symbols (4 x role + fault)."""
    rules, short = compress(sequences)
    matrices = [symbol_matrix(s) for s in range(16)]
    for a, b in rules:
        matrices.append([then(row, matrices[b]) for row in matrices[a]])
    solved = []
    for symbols in short:
        row = [(0, 0, ""), None, None, None]
        for s in symbols.tolist():
            row = then(row, matrices[s])
        # Turns that complete the last pair: two after a system turn, one after a user turn.
        cost, _, edits = min((way[0] + INSERT_COST * missing, way[1], (way[2], INSERT * missing))
                             for way, missing in zip(row, (0, 2, 1, 0)) if way)
        solved.append((cost, spelled_out(edits)))
    return solved


# ---------------------------------------------------------------- Spark

def _results(rows: list[tuple], id_type: pa.DataType, *texts: str) -> pa.RecordBatch:
    """One row for each conversation: its id, the counts and the named texts."""
    types = [id_type, *[pa.int64()] * len(RESULT), *[pa.string()] * len(texts)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", *RESULT, *texts])


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, cost and edits of every conversation, from its rows in order."""
    done: list[list] = []
    held = None  # the conversation that isn't complete: id, symbols, first turn, last turn, turns

    def solved():
        distinct = list(dict.fromkeys(bytes(c[1]) for c in done))
        edits = dict(zip(distinct, cheapest_edits(distinct)))
        rows = []
        for conv_id, symbols, low, high, turns in done:
            own = np.frombuffer(bytes(symbols), np.uint8)
            role, faults = own >> 2, np.bincount(own & 3, minlength=4).tolist()
            legal = ((role[:-1] == 0) | (role[:-1] == 2)) & (role[1:] == 1) | (role[:-1] == 1) & (role[1:] == 2)
            rows.append((conv_id, 0 if low is None else high - low + 1 - turns, *faults[1:],
                         int((~legal).sum()), *edits[own.tobytes()]))
        done.clear()
        return _results(rows, id_type, "audit")

    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        opens = np.flatnonzero(batch.column("place").to_numpy() == 1).tolist()
        symbols = batch.column("symbol").to_numpy().astype(np.uint8).tobytes()
        new_turn, turn = batch.column("new_turn").to_numpy(), batch.column("turn")
        cuts = sorted({0, *opens, batch.num_rows})
        for a, b in zip(cuts, cuts[1:]):
            if not opens or a >= opens[0]:
                if held:
                    done.append(held)
                held = [batch.column("conv_id")[a].as_py(), bytearray(), None, None, 0]
            held[1] += symbols[a:b]
            own = np.flatnonzero(new_turn[a:b])
            if len(own):
                held[2] = turn[a + int(own[0])].as_py() if held[2] is None else held[2]
                held[3] = turn[a + int(own[-1])].as_py()
                held[4] += len(own)
        if done:
            yield solved()
    if held:
        done.append(held)
        yield solved()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every repaired conversation, from its edits and then its rows in order."""
    done: list[tuple] = []
    held = audit = None
    place = turns = 0
    last, text_hash = "", hashlib.sha256()

    def add(role: str, text: bytes) -> None:
        nonlocal turns, last
        text_hash.update(b"\n" * (turns > 0) + role.encode() + b":" + text)
        turns, last = turns + 1, role[:1]

    def add_fitting(text: bytes = b"") -> None:
        add(ROLES["a" if last == "u" else "u"], text)

    def close() -> None:
        for _ in audit[place:]:
            add_fitting()
        done.append((*held, audit, text_hash.hexdigest()))

    for batch in batches:
        columns = {c: batch.column(c) for c in batch.schema.names}
        kinds, roles = columns["kind"].to_pylist(), columns["role"].to_pylist()
        texts = columns["text"].cast(pa.binary())
        for k, kind in enumerate(kinds):
            if kind == 0:
                if held:
                    close()
                held, audit = (columns["conv_id"][k].as_py(), *[0] * len(RESULT)), ""
                place, turns, last, text_hash = 0, 0, "", hashlib.sha256()
            elif kind == 1:
                held = (held[0], *(columns[c][k].as_py() for c in RESULT))
                audit = columns["audit"][k].as_py()
            else:
                while audit[place] == INSERT:
                    add_fitting()
                    place += 1
                if audit[place] == KEEP:
                    add(roles[k], texts[k].as_py())
                elif audit[place] == REROLE:
                    add_fitting(texts[k].as_py())
                place += 1
        if done:
            yield _results(done, columns["conv_id"].type, "audit", "repaired_sha256")
            done.clear()
    if held:
        close()
        yield _results(done, columns["conv_id"].type, "audit", "repaired_sha256")


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, its cheapest repair and the hash of the repaired text.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Every ``conv_id`` of ``conversations`` (``rows`` by default) gets a
    row, with zeros and an empty repair if no turn of it is left.

    Returns ``conv_id``; ``gaps``, the numbers missing between the first and
    last turn; how many turns are ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (they don't end in ``.``, ``!`` or ``?``), the first
    of these counting; ``illegal``, the neighbours whose roles don't follow
    each other; ``cost``; ``audit``, a letter for each edit in order (Keep, Rerole,
    Delete, Insert), of equally cheap ones the first in ASCII order; and
    ``repaired_sha256``, of the lines ``role:text``.

    A null role or text counts as one space, so the turn is blank or has no
    known role. Turns without a number come first. Rows with the same number
    follow role and text (its first 64 characters, then its hash). Rows without
    ``conv_id`` are one conversation. Empty tables give an empty result.
    """
    spark = rows.sparkSession
    id_type = rows.schema["conv_id"].dataType.simpleString()
    clean = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # Texts stay behind here: a row's symbol and sort keys say all that the edits depend on.
    end = F.substring(F.rtrim(F.col("text"), F.lit(WHITE_SPACE)), -1, 1)
    light = clean.select("conv_id", "turn", "role", F.substring("text", 1, 64).alias("head"), F.md5("text").alias("digest"),
                         F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(NO_FAULT).alias("fault"))
    order = [F.col("turn").asc_nulls_first(), "role", "head", "digest"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    initial = F.substring("role", 1, 1)
    fault = F.when((F.col("fault") != BLANK) & (F.col("copy") > 1), DUPLICATE).otherwise(F.col("fault"))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    placed = light.withColumn("place", F.row_number().over(in_order)) \
        .withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))) \
        .withColumn("copy", F.row_number().over(same)) \
        .select("conv_id", "turn", "place", F.col("new_turn").cast("int").alias("new_turn"),
                (role * 4 + fault).alias("symbol")) \
        .sortWithinPartitions("conv_id", "place")
    counts = ", ".join(f"{c} long" for c in RESULT)
    decided = placed.mapInArrow(_decide, f"conv_id {id_type}, {counts}, audit string")

    # A conversation's id, then its edits, then its rows, as one stream.
    found = [F.lit(None).cast("long").alias(c) for c in RESULT]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
    ids = (rows if conversations is None else conversations.select(F.col("conv_id").cast(id_type).alias("conv_id")))
    stream = ids.select("conv_id").distinct() \
        .select("conv_id", F.lit(0).alias("kind"), *found, F.lit(None).cast("string").alias("audit"), *nothing) \
        .union(decided.select("conv_id", F.lit(1), *RESULT, "audit", *nothing)) \
        .union(clean.select("conv_id", F.lit(2), *found, F.lit(None).cast("string"), "turn", "role", "text"))
    return stream.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64), F.md5("text")) \
        .mapInArrow(_apply, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
