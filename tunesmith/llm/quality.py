"""Text quality by Naive Bayes support vectors on n-gram indicators.

A text is the set of n-grams that occur in it: its words, and sequences of up
to three word shapes (case, punctuation, length, and whether a word repeats
the one before), which say how a text is written in any language. Each
indicator is scaled by the log ratio of how often the two classes have it, and
a linear hinge-loss model on the scaled indicators is fitted by dual
coordinate descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunesmith.llm.labelled import class_weights, fit_line, labelled_sample, sigmoid
from tunesmith.llm.text import LOWER, byte_set, doc_texts, find_words, listed_slices, mix, text_slices, word_hashes

BUCKETS_LOG2 = 18
#: Indicators that fewer texts of the sample have are left out.
LEAST_TEXTS = 3

#: The most labelled texts of each class that a model is fitted on, and their bytes in all.
SAMPLE_ROWS, SAMPLE_BYTES = 2500, 2500 * 16384

_UPPER = byte_set((ord("A"), ord("Z")))
_DIGIT = byte_set((ord("0"), ord("9")))
_LETTER = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))
_SIGN = ~(_LETTER | _DIGIT)


class Model(NamedTuple):
    ratios: np.ndarray  # each indicator's log-count ratio, 0 if it is left out
    weights: np.ndarray  # its weight times its ratio
    bias: float
    slope: float  # from the margin to the log odds
    offset: float


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a slice's rows: row and bucket of each, in order of the row."""
    starts, ends, first = find_words(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = word_hashes(LOWER[data], starts, ends)

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return sums[ends] - sums[starts]

    upper, letters, digits, signs = (count(t) for t in (_UPPER, _LETTER, _DIGIT, _SIGN))
    case = np.where(letters == 0, 0, np.where(upper == 0, 1, np.where(upper == 1, 2, np.where(2 * upper > letters, 3, 4))))
    length = np.searchsorted([4, 13, 30], letters)
    repeat = np.zeros(len(words), np.int64)
    repeat[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    shape = (((case * 4 + np.minimum(signs, 3)) * 4 + length) * 2 + (digits > 0)) * 2 + repeat + 1
    keys = [words]
    for size in (1, 2, 3):
        code = np.zeros(max(0, len(shape) - size + 1), np.int64)
        for k in range(size):
            code = code * 1024 + shape[k:k + len(code)]
        keys.append(mix(code.astype(np.uint64) + np.uint64(size)))
    found = []
    for k, key in enumerate(keys):
        whole = row[:len(key)] == row[len(row) - len(key):] if k > 1 else slice(None)
        found.append((row[:len(key)][whole].astype(np.uint64) << np.uint64(BUCKETS_LOG2))
                     | (key[whole] >> np.uint64(64 - BUCKETS_LOG2)))
    both = np.unique(np.concatenate(found))
    return (both >> np.uint64(BUCKETS_LOG2)).astype(np.int64), (both & np.uint64((1 << BUCKETS_LOG2) - 1)).astype(np.int64)


def margins(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every row's margin; the scaled indicators of a row have length 1."""
    row, bucket = indicators(data, offsets)
    many = len(offsets) - 1
    size = np.sqrt(np.bincount(row, model.ratios[bucket] ** 2, many))
    return np.bincount(row, model.weights[bucket], many) / np.maximum(size, 1e-9) + model.bias


def hinge_weights(x: np.ndarray, first: np.ndarray, bucket: np.ndarray, y: np.ndarray, cost: float, epochs: int,
                  seed: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear hinge-loss model by dual coordinate descent.

    Row i has the values ``x[first[i]:first[i + 1]]`` at the places ``bucket``
    of the same range, and the class ``y[i]`` of -1 or 1.
    """
    rng = np.random.default_rng(seed)
    w, bias, alpha = np.zeros(1 << BUCKETS_LOG2), 0.0, np.zeros(len(y))
    square = np.add.reduceat(np.append(x ** 2, 0), first[:-1]) * (np.diff(first) > 0) + 1  # 1: the bias
    limit = cost * class_weights(y > 0, 0.5)
    for _ in range(epochs):
        moved = 0.0
        for i in rng.permutation(len(y)):
            part = slice(first[i], first[i + 1])
            at, own = bucket[part], x[part]
            slope = y[i] * (w[at] @ own + bias) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), limit[i])
            step = (new - alpha[i]) * y[i]
            if step:
                w[at] += step * own
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-4:
            break
    return w, bias


def fit(texts: list[str], good: np.ndarray, share: float, cost: float = 1.0, epochs: int = 40, seed: int = 7) -> Model:
    """Fit the model on labelled texts; ``share`` of all labelled texts are good."""
    buckets = 1 << BUCKETS_LOG2
    if len(set(good.tolist())) < 2:
        known = (good.sum() + 0.5) / (len(good) + 1)
        return Model(np.zeros(buckets), np.zeros(buckets), 0.0, 0.0, float(np.log(known / (1 - known))))
    found = [(first + row, bucket) for first, data, offsets in listed_slices(texts)
             for row, bucket in [indicators(data, offsets)]]
    row, bucket = (np.concatenate(column) for column in zip(*found))
    have = [np.bincount(bucket[good[row] == k], minlength=buckets) for k in (0, 1)]
    ratios = np.log((have[1] + 1) / (have[1] + 1).sum()) - np.log((have[0] + 1) / (have[0] + 1).sum())
    ratios[have[0] + have[1] < LEAST_TEXTS] = 0
    used = ratios[bucket] != 0
    row, bucket = row[used], bucket[used]
    size = np.sqrt(np.bincount(row, ratios[bucket] ** 2, len(texts)))
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    w, bias = hinge_weights(ratios[bucket] / size[row], first, bucket, 2.0 * good - 1, cost, epochs, seed)
    model = Model(ratios, ratios * w, bias, 1.0, 0.0)
    found = np.concatenate([margins(model, data, offsets) for _, data, offsets in listed_slices(texts)])
    line = fit_line(found, good, class_weights(good, share))
    return model._replace(slope=line[0], offset=line[1])


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from labelled documents; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).

    It is fitted on at most ``SAMPLE_ROWS`` whole texts of each class, of
    ``SAMPLE_BYTES`` together. With no labels, or only one class, all texts get the same score.
    """
    return fit(*labelled_sample(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_BYTES))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is good, of every document.

    Null and empty texts have no n-gram and get the score of the model's bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches):
        known = Model(*shared.value)
        for rows, data, offsets in text_slices(batches):
            found = sigmoid(known.slope * margins(known, data, offsets) + known.offset)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return doc_texts(docs).mapInArrow(score, "doc_id long, score double")
