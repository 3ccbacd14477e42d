"""Phrases whose words belong together, mined shard by shard.

A phrase that is frequent in the whole corpus is frequent in some shard, if the
support asked of a shard is lowered to its share of all words. So every shard
is mined completely by itself, and the union of what is frequent in one holds
all phrases worth counting. Where a shard doesn't report a phrase, it has less
than its support; phrases that can't be frequent even so are dropped from the
union. A second pass counts the rest everywhere.

Counts are by text, so they are exact. Hashes only tell which phrases can be
left out, in filters of bounded size that never refuse a phrase that counts.
In a very large corpus a shard's support falls to one. Then shards report all
phrases without rare words, and the sums of these reports leave few to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunesmith.llm.hash_filter import HashFilter, build_filter
from tunesmith.llm.text import BASE, LOWER, byte_set, find_words, mix, ragged, text_slices, word_hashes
from tunesmith.session import new_run_folder

BREAKS = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
IN_WORD = ~(BREAKS | byte_set((0x20, 0x20), (0x09, 0x09)))
#: Least words of a shard, unless its task has fewer; the most are twice as many. In a larger shard
#: more support is asked, so that it reports fewer phrases.
SHARD_WORDS = 3_000_000
#: The phrases of a language are ranked in so many parts first.
PARTS = 64
#: Hashes are computed for so many phrases at a time.
BLOCK = 1 << 19


def lang_texts(docs: DataFrame) -> DataFrame:
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


class Slice:
    """The words of some texts: lower-cased, hashed together with their language, and the piece each is in."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
        self.langs = rows.column("lang")
        self.data = LOWER[data]
        self.starts, self.ends, first = find_words(self.data, offsets, IN_WORD)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        codes = self.langs.dictionary_encode()
        own = np.array([xxhash.xxh64_intdigest(x) for x in codes.dictionary.to_pylist()], np.uint64)
        self.words = word_hashes(self.data, self.starts, self.ends) ^ own[codes.indices.to_numpy()][self.row]
        # The number of breaks before a word tells its piece; another text is another piece.
        self.piece = (np.searchsorted(np.flatnonzero(BREAKS[self.data]), self.starts) + self.row).astype(np.int32)

    def counted(self, at: np.ndarray, size: int, hashes: np.ndarray) -> pa.RecordBatch:
        """The different phrases among those of ``size`` words that start at the words ``at``, and their numbers."""
        hashes, one, counts = np.unique(hashes, return_index=True, return_counts=True)
        at = at[one]
        # Word by word with one space between them, whatever stands there in the text.
        word = ragged(at, np.full(len(at), size))
        lengths = (self.ends - self.starts)[word]
        places = np.concatenate([[0], np.cumsum(lengths + 1)])
        text = np.full(places[-1], 0x20, np.uint8)
        text[ragged(places[:-1], lengths)] = self.data[ragged(self.starts[word], lengths)]
        starts = places[::size] if len(at) else places[:1]
        keep = np.ones(len(text), bool)
        keep[starts[1:] - 1] = False  # the space after the last word
        ends = (starts - np.arange(len(starts))).astype(np.int32)
        phrases = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.tobytes()), pa.py_buffer(text[keep].tobytes()))
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(self.row[at])), phrases, pa.array(np.full(len(at), size, np.int32)),
             pa.array(hashes.view(np.int64)), pa.array(counts)], ["lang", "phrase", "size", "hash", "count"])


def phrases_of(words: np.ndarray, piece: np.ndarray, longest: int, usable: np.ndarray, select) -> Iterator[tuple]:
    """Start, size and hash of phrases of 2 to ``longest`` words, each size built on the one before.

    ``usable`` marks the words that may be part of one; ``select`` tells from
    the hashes of a size which phrases stay. Only phrases whose two parts of one
    word less have stayed are looked at.
    """
    alive, shorter = usable, words
    for size in range(2, longest + 1):
        at = np.flatnonzero(alive[:-1] & alive[1:])
        at = at[at + size <= len(words)]
        at = at[piece[at] == piece[at + size - 1]]
        hashes = np.empty(len(at), np.uint64)
        for k in range(0, len(at), BLOCK):
            own = at[k:k + BLOCK]
            hashes[k:k + BLOCK] = mix(shorter[own] * np.uint64(BASE) + words[own + size - 1])
        stay = select(hashes)
        at, hashes = at[stay], hashes[stay]
        alive, shorter = np.zeros(len(words), bool), np.zeros(len(words), np.uint64)
        alive[at], shorter[at] = True, hashes
        yield at, size, hashes


COUNTED = "lang string, phrase string, size int, hash long, count long"


def _total(counted: DataFrame) -> DataFrame:
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"), F.min("hash").alias("hash"))


def count_words(texts: DataFrame) -> DataFrame:
    """Every word of every language with its number of occurrences."""
    def count(batches):
        for part in text_slices(batches):
            words = Slice(*part)
            yield words.counted(np.arange(len(words.words)), 1, words.words)

    return _total(texts.mapInArrow(count, COUNTED))


def sorted_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, and how often each occurs."""
    ordered = np.sort(hashes)
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    return ordered[new], np.diff(new, append=len(ordered))


def mine_shard(shard: list[tuple[np.ndarray, np.ndarray]], words_in: HashFilter, longest: int,
               local: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and counts of all phrases that the shard, a list of words and their pieces, has ``local`` times."""
    words = np.concatenate([w for w, _ in shard])
    shifts = np.cumsum([0, *(int(p[-1]) + 1 if len(p) else 0 for _, p in shard)])
    piece = np.concatenate([p + np.int32(shift) for (_, p), shift in zip(shard, shifts)])
    shard.clear()
    reports = []

    def enough(hashes):
        found, counts = sorted_counts(hashes)
        found, counts = found[counts >= local], counts[counts >= local]
        reports.append((found, counts))
        stay = np.ones(len(hashes), bool)
        if local > 1:
            ends = np.append(found, 0)
            for k in range(0, len(hashes), BLOCK):
                own = hashes[k:k + BLOCK]
                stay[k:k + BLOCK] = ends[np.searchsorted(found, own)] == own
        return stay

    for _ in phrases_of(words, piece, longest, words_in.may_hold(words), enough):
        yield reports.pop()


def possibly_frequent(texts: DataFrame, frequent_words, all_words: int, support: int, longest: int, folder: str) -> DataFrame:
    """``hash`` of the phrases that may occur ``support`` times, judged by what the shards report."""
    def mine(batches):
        def mined(parts: list) -> Iterator[pa.RecordBatch]:
            local = -(-support * sum(len(w) for w, _ in parts) // all_words)
            # A shard that doesn't report a phrase may have it up to local - 1 times. That is summed over all
            # shards, in the row without a hash, so those that do report it take it off their count.
            yield report([None], [local - 1])
            for found, counts in mine_shard(parts, HashFilter(frequent_words.value), longest, local):
                yield report(found.view(np.int64), counts - (local - 1))

        report = lambda hashes, counts: pa.RecordBatch.from_arrays(
            [pa.array(hashes, pa.int64()), pa.array(counts, pa.int64())], ["hash", "count"])
        shard, sizes = [], []
        for part in text_slices(batches):
            found = Slice(*part)
            shard.append((found.words, found.piece))
            sizes.append(len(found.words))
            if sum(sizes) >= 2 * SHARD_WORDS:
                whole = int(np.searchsorted(np.cumsum(sizes), SHARD_WORDS)) + 1
                yield from mined(shard[:whole])
                shard, sizes = shard[whole:], sizes[whole:]
        if sum(sizes):
            yield from mined(shard)

    texts.mapInArrow(mine, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count")).write.parquet(folder)
    reports = texts.sparkSession.read.parquet(folder)
    unreported = reports.where("hash is null").agg(F.sum("count")).first()[0] or 0
    return reports.where(F.col("hash").isNotNull() & (F.col("count") + unreported >= support)).select("hash")


def count_phrases(texts: DataFrame, frequent_words, candidates, longest: int) -> DataFrame:
    """The number of occurrences of every phrase whose hash is among the candidates."""
    def count(batches):
        words_in, phrases_in = HashFilter(frequent_words.value), HashFilter(candidates.value)
        for part in text_slices(batches):
            own = Slice(*part)
            for found in phrases_of(own.words, own.piece, longest, words_in.may_hold(own.words), phrases_in.may_hold):
                yield own.counted(*found)

    return _total(texts.mapInArrow(count, COUNTED))


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """The phrases of 1 to ``longest`` words that a language has ``support`` times, and the words of each language.

    Returns ``lang``, ``phrase``, ``size`` and ``count``; and ``lang`` and ``words``.
    """
    spark, texts = docs.sparkSession, lang_texts(docs)
    folder = new_run_folder(spark, "phrases")
    count_words(texts).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("words"))
    frequent = words.where(F.col("count") >= support)
    all_words = words.agg(F.sum("count")).first()[0] or 1
    usable = spark.sparkContext.broadcast(build_filter(frequent).bits)
    possible = possibly_frequent(texts, usable, all_words, support, longest, f"{folder}/reports")
    candidates = spark.sparkContext.broadcast(build_filter(possible).bits)
    count_phrases(texts, usable, candidates, longest).where(F.col("count") >= support).write.parquet(f"{folder}/phrases")
    found = frequent.unionByName(spark.read.parquet(f"{folder}/phrases"))
    return found.select("lang", "phrase", "size", "count"), totals


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; a phrase is 2 to
    ``longest`` words in a row. Cut in two, its score is 1000 times how much more
    often the parts meet than they would by chance; the cut with the lowest
    score counts, of equal ones the first. A phrase that only occurs inside one
    longer phrase is left out.

    Returns ``lang`` (``und`` for null), ``rank`` from 1, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its parts), ``n`` (words of the
    language) and ``score``. Ties go to the more frequent phrase, then by UTF-8
    bytes. Null and empty texts have no phrases; an empty table gives an empty
    result. Repeated rows count each time.
    """
    counts, totals = frequent_phrases(docs, support, longest)
    phrases = counts.where("size > 1").withColumnRenamed("count", "a")
    # A longer phrase that is as frequent contains one that is one word longer than this and as frequent.
    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("a"))
    part = lambda side: counts.select("lang", F.col("phrase").alias(f"{side}_part"), F.col("count").alias(side))
    cuts = phrases.join(covered, ["lang", "phrase", "a"], "left_anti") \
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("l_part", F.expr("substring_index(phrase, ' ', cut)")) \
        .withColumn("r_part", F.expr("substring_index(phrase, ' ', cut - size)")) \
        .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr("(cast(1000 * a as decimal(18)) * cast(words as decimal(19)))"
                   " div (cast(l as decimal(18)) * cast(r as decimal(19)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("words").alias("n")) \
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    # The best of each of many parts first, so that no task sorts all phrases of a language.
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    ranked = lambda *keys: F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("a").desc(), "phrase"))
    return scored.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score") \
        .withColumn("rank", ranked("lang", part_of)).where(F.col("rank") <= top) \
        .withColumn("rank", ranked("lang")).where(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
