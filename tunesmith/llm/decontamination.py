"""Benchmark passages in a corpus, found with suffix arrays of its shards.

Each slice of documents is a shard with a suffix array: its word positions in
the order of the words that follow. Every suffix of every benchmark item is
looked up by binary search, which gives all places that share its first
``window`` words. Only positions followed by benchmark words can match, so the
array leaves out all others.

The benchmark goes to every task in blocks of bounded size, each searched over
all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.text import LOWER, byte_set, doc_texts, find_words, ragged, text_key, text_slices, word_hashes

#: Letters and digits, and all characters beyond ASCII.
WORD = byte_set((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))

#: Bytes of benchmark text that are searched at a time.
BLOCK_BYTES = 16 << 20

HITS = "doc_id long, n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


class TestSuffixes:
    """The distinct suffixes of a block of items, cut after ``window`` words, in order.

    Words are numbered from 1 in a fixed order; a suffix is the row of its word
    numbers as big-endian bytes, so bytes sort as words do. An item shorter
    than ``window`` has one suffix, filled up with zeros.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        texts = [text.encode() for _, text in items]
        offsets = np.cumsum([0, *map(len, texts)])
        data = LOWER[np.frombuffer(b"".join(texts), np.uint8)]
        starts, ends, first = find_words(data, offsets, WORD)
        words = word_hashes(data, starts, ends)
        self.window, self.vocabulary = window, np.unique(words)
        number = np.searchsorted(self.vocabulary, words) + 1
        size = np.diff(first)
        many = np.where(size >= window, size - window + 1, np.minimum(size, 1))
        at, item = ragged(first[:-1], many), np.repeat(np.arange(len(items)), many)
        keys = suffix_keys(number, at, np.minimum(window, size[item]), window)
        self.keys, which = np.unique(keys, return_inverse=True)
        pairs = np.unique(np.stack([which.reshape(-1), item], axis=1), axis=0) if len(item) else np.zeros((0, 2), int)
        self.items, self.first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.keys) + 1))
        self.names = np.array([str(name) for name, _ in items], object)
        rows = self.keys.view(">u4").reshape(-1, window) if len(self.keys) else np.zeros((0, window), ">u4")
        self.length = (rows > 0).sum(axis=1)
        # The last suffix that begins with this one: zeros become the largest number.
        self.last = np.ascontiguousarray(np.where(rows > 0, rows, 0xFFFFFFFF).astype(">u4")).view(self.keys.dtype).reshape(-1)


def suffix_keys(number: np.ndarray, at: np.ndarray, length: np.ndarray, window: int) -> np.ndarray:
    """The first ``length`` (at most ``window``) word numbers from each position, as sortable bytes."""
    steps = np.arange(window)
    rows = number[np.minimum(at[:, None] + steps, max(len(number) - 1, 0))] if len(at) else np.zeros((0, window), int)
    rows = np.where(steps < length[:, None], rows, 0).astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * window}").reshape(-1)


def search_slice(tests: TestSuffixes, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each row's first word, which words are hit, and pairs of a row and a matching item."""
    data = LOWER[data]
    starts, ends, first = find_words(data, offsets, WORD)
    covered = np.zeros(len(starts), bool)
    none = np.zeros(0, np.int64)
    if not len(starts) or not len(tests.keys):
        return first, covered, none, none
    words = word_hashes(data, starts, ends)
    at = np.minimum(np.searchsorted(tests.vocabulary, words), len(tests.vocabulary) - 1)
    number = np.where(tests.vocabulary[at] == words, at + 1, 0)
    # How many benchmark words follow from each position, within its row.
    stop = np.full(len(number) + 1, len(number))
    stop[:-1][number == 0] = np.flatnonzero(number == 0)
    stop[first] = first
    ahead = np.minimum.accumulate(stop[:0:-1])[::-1]  # the nearest stop after each position
    run = np.where(number > 0, ahead - np.arange(len(number)), 0)
    place = np.flatnonzero(run >= tests.length.min())
    keys = suffix_keys(number, place, np.minimum(run[place], tests.window), tests.window)
    order = np.argsort(keys, kind="stable")  # the shard's suffix array
    suffixes = keys[order]
    low, high = np.searchsorted(suffixes, tests.keys, "left"), np.searchsorted(suffixes, tests.last, "right")
    many = high - low
    hit = place[order[ragged(low, many)]]
    test = np.repeat(np.arange(len(many)), many)
    change = np.bincount(hit, minlength=len(number) + 1) - np.bincount(hit + tests.length[test], minlength=len(number) + 1)
    covered = np.cumsum(change)[:-1] > 0
    row = np.searchsorted(first, hit, "right") - 1
    pairs = np.unique(row * len(tests.keys) + test)
    row, test = pairs // len(tests.keys), pairs % len(tests.keys)
    many = tests.first[test + 1] - tests.first[test]
    return first, covered, np.repeat(row, many), tests.items[ragged(tests.first[test], many)]


def search_block(texts: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    """Every document's stretches of hit words and the items found in it."""
    tests = texts.sparkSession.sparkContext.broadcast(TestSuffixes(items, window))

    def search(batches):
        for rows, data, offsets in text_slices(batches):
            first, covered, row, item = search_slice(tests.value, data, offsets)
            found: list[list[str]] = [[] for _ in range(rows.num_rows)]
            pairs = np.unique(row * (len(items) + 1) + item)
            for r, i in zip((pairs // (len(items) + 1)).tolist(), (pairs % (len(items) + 1)).tolist()):
                found[r].append(tests.value.names[i])
            spans: list[list[dict]] = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                own = np.diff(np.concatenate([[0], covered[a:b].view(np.int8), [0]])) if covered[a:b].any() else []
                spans.append([{"start": s, "stop": e} for s, e in
                              zip(np.flatnonzero(np.equal(own, 1)).tolist(), np.flatnonzero(np.equal(own, -1)).tolist())])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(found, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    return texts.mapInArrow(search, HITS)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each document holds ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a match),
    ``longest_hit`` (words of the longest matched stretch), ``spans`` (the matched
    stretches, as word positions) and ``items`` (their ``item_id`` as strings, in
    order) for every row, also where rows share a ``doc_id`` or have none. Null and
    wordless texts match nothing, on either side; a null ``item_id`` is named ``null``.
    """
    texts = doc_texts(docs)
    tests = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("name"),
                             F.col("text").cast("string").alias("text")).where("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    # The hits of several blocks are put together by text, as a doc_id needn't be a row's own.
    searched = texts if blocks == 1 else texts.select(text_key().alias("doc_id"), "text")
    found = None
    for k in range(blocks):
        block = tests if blocks == 1 else tests.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k)
        hits = search_block(searched, [tuple(r) for r in block.collect()], window)
        if blocks > 1:
            hits = hits.dropDuplicates(["doc_id"])  # copies of a text have the same hits
        found = hits if found is None else found.union(hits)
    if blocks > 1:
        found = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                            F.flatten(F.collect_list("spans")).alias("spans"),
                                            F.flatten(F.collect_list("items")).alias("items"))
        # Stretches of different blocks may overlap: join them up.
        found = found.withColumn("spans", F.expr("""aggregate(array_sort(spans),
            cast(array() as array<struct<start:int,stop:int>>), (done, x) ->
            if(size(done) > 0 and x.start <= element_at(done, -1).stop,
               concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                      'stop', greatest(element_at(done, -1).stop, x.stop)))),
               concat(done, array(x))))"""))
        found = texts.select("doc_id", text_key().alias("_text")).join(found.withColumnRenamed("doc_id", "_text"), "_text")
    lengths = F.transform("spans", lambda x: (x["stop"] - x["start"]).cast("long"))
    return found.select("doc_id", "n_words",
                        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_hit"),
                        F.coalesce(F.array_max(lengths), F.lit(0).cast("long")).alias("longest_hit"), "spans",
                        F.array_sort(F.array_distinct("items")).alias("items"))


def contaminated(words_per_hit: int = 20) -> Column:
    """Whether at least one in ``words_per_hit`` words of a row of ``benchmark_hits`` lies in a match."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20) -> DataFrame:
    """``docs`` without the rows that have at least one in ``words_per_hit`` words in benchmark matches.

    Each row is judged by its own text, also where rows have no ``doc_id`` or share one.
    """
    texts = docs.select(text_key().alias("doc_id"), "text")
    bad = benchmark_hits(texts, benchmark, window).where(contaminated(words_per_hit)) \
        .select(F.col("doc_id").alias("_bad_text"))
    return docs.join(bad, text_key(docs["text"]) == bad["_bad_text"], "left_anti")
