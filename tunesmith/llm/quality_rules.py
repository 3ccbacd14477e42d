"""Quality rules whose limits follow the corpus.

A text's share of symbols, repeated lines or repeated words says little by
itself: code, lyrics and forum posts differ, and so do languages. So each
measure is held against what is usual for texts of the same language and
source. Quantile sketches give the usual range: a sketch has a bounded size,
tasks sketch their own rows, and the sketches of a group are merged. The
sketches of small groups are merged further, over the language and then over
everything, until they stand for enough texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.text import NOT_SPACE, byte_set, find_words, span_hashes, text_slices, word_hashes
from tunesmith.session import new_run_folder

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
REPEAT_WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: A text is unusual if a measure lies further outside the middle half of its group than so many times
#: that half's width. A width is at least that given here, or very uniform groups would lose good texts.
FENCE = 3.0
LEAST_WIDTH = {"word_length": 0.5, "symbols": 0.02, "dup_lines": 0.02, "repeats": 0.1}
#: Measures of short texts vary more: at so many words a range is wider by half its width (factor sqrt(2)).
SHORT_TEXT = 100
#: Groups with fewer texts take the limits of their language, or of all texts.
LEAST_TEXTS = 200
#: A hot group's rows meet its limits in so many tasks.
SALTS = 32


def _again(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each key whether an equal one stands earlier in the same row."""
    order = np.lexsort((np.arange(len(keys)), keys, row))
    again = np.zeros(len(keys), bool)
    again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    return again


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of every row of a slice of texts (see :func:`measure`)."""
    n = len(offsets) - 1
    starts, ends, first = find_words(data, offsets)
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    # Every byte but a continuation byte begins a character.
    out = {"n_words": np.diff(first), "word_chars": total(NOT_SPACE[data] & (data & 0xC0 != 0x80)),
           "n_symbols": total(SYMBOLS[data])}

    # Lines end at line feeds and with their text.
    line_starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_row = np.searchsorted(offsets[1:], line_starts, "right")
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = line_starts[has_word], line_ends[has_word], line_row[has_word]
    again = _again(word_hashes(data, line_starts, line_ends), line_row)
    out["n_dup_lines"] = np.bincount(line_row[again], minlength=n)

    words = word_hashes(data, starts, ends)
    word_row = np.repeat(np.arange(n), np.diff(first))
    at = np.arange(max(0, len(words) - REPEAT_WINDOW + 1))
    at = at[word_row[at] == word_row[at + REPEAT_WINDOW - 1]]
    windows = span_hashes(words, at, at + REPEAT_WINDOW)
    later = _again(windows, word_row[at])
    # Seen from the end, the first of several equal windows is a repeat too.
    twice = later | _again(windows[::-1], word_row[at][::-1])[::-1]
    change = np.bincount(at[twice], minlength=len(words) + 1) - np.bincount(at[twice] + REPEAT_WINDOW, minlength=len(words) + 1)
    out["n_repeat_words"] = np.bincount(word_row[np.cumsum(change)[:len(words)] > 0], minlength=n)
    return out


def measure(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, with its ``doc_id``, ``lang`` and ``source``.

    ``n_words`` (runs of characters other than ASCII white space), ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words in five-word windows
    that the text has at least twice). Null texts are empty.
    """
    def count(batches):
        for rows, data, offsets in text_slices(batches):
            counts = text_counts(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in ("doc_id", "lang", "source")), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                ["doc_id", "lang", "source", *COUNTS])

    groups = [(F.col(c) if c in docs.columns else F.lit(None)).cast("string").alias(c) for c in ("lang", "source")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *groups,
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Fixed rules that hold in every group: under ten words, or over a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def measures() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {"word_length": per_word("word_chars"), "symbols": per_word("n_symbols"),
            "dup_lines": per_word("n_dup_lines"), "repeats": per_word("n_repeat_words")}


def group_limits(measured: DataFrame) -> DataFrame:
    """The usual range of every measure for each ``lang`` and ``source``: ``<measure>_low`` and ``_high``.

    Texts without words don't count. All groups are listed, null ones included.
    """
    names, spark = list(LEAST_WIDTH), measured.sparkSession
    folder = new_run_folder(spark, "quality-sketches")
    measured.where("n_words > 0").groupBy("lang", "source") \
        .agg(F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(measures()[c]).alias(c) for c in names]) \
        .write.parquet(folder)
    own = spark.read.parquet(folder)
    merged = [F.sum("texts").alias("texts"), *[F.kll_merge_agg_double(c).alias(c) for c in names]]
    sketches = F.struct("texts", *names)
    by_lang = own.groupBy("lang").agg(*merged).select(F.col("lang").alias("of_lang"), sketches.alias("wider"))
    of_all = own.agg(*merged).select(sketches.alias("widest"))
    # The one row for all texts joins every group; groups are few against the texts.
    groups = own.select("lang", "source", sketches.alias("own")) \
        .join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(of_all))
    groups = groups.withColumn("chosen", F.when(F.col("own.texts") >= LEAST_TEXTS, F.col("own"))
                               .when(F.col("wider.texts") >= LEAST_TEXTS, F.col("wider")).otherwise(F.col("widest")))
    limits = []
    for c in names:
        low, high = (F.kll_sketch_get_quantile_double(f"chosen.{c}", F.lit(rank)) for rank in (0.25, 0.75))
        width = FENCE * F.greatest(high - low, F.lit(LEAST_WIDTH[c]))
        limits += [low.alias(f"{c}_low"), high.alias(f"{c}_high"), width.alias(f"{c}_width")]
    return groups.select("lang", "source", *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of every document (see :func:`measure`), ``base_failed`` and ``kept``.

    ``kept`` is false for texts that fail a fixed rule, or of which a measure is
    unusual for their language and source: symbols, repeated lines or repeated
    words above the usual range, or a mean word length outside it. ``lang`` and
    ``source`` may be null or missing; such documents are groups too. Every row
    is judged by itself, so rows may share a ``doc_id`` or have none. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "quality-measures")
    measure(docs).write.parquet(folder)
    measured = spark.read.parquet(folder)
    limits = group_limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"}) \
        .withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = measured.withColumn("part", F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(SALTS)).cast("int"))
    joined = dealt.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
                        & (F.col("part") == F.col("of_part")), "left")
    short = F.sqrt(1 + SHORT_TEXT / F.greatest("n_words", F.lit(1)))
    unusual = F.lit(False)
    for c, value in measures().items():
        unusual |= value > F.col(f"{c}_high") + short * F.col(f"{c}_width")
    unusual |= measures()["word_length"] < F.col("word_length_low") - short * F.col("word_length_width")
    # Groups without a single word have no limits, but their texts fail the fixed rules.
    return joined.select("doc_id", *COUNTS, base_failed().alias("base_failed"),
                         (~base_failed() & ~F.coalesce(unusual, F.lit(False))).alias("kept"))
