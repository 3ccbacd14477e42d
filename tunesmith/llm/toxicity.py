"""Toxic texts by subword embeddings, so that misspelt words are recognised by their parts.

Every character n-gram of a word, its edges marked by a space, has a small
vector. A passage of a few words is the average of its n-gram vectors, and a
linear softmax on it tells toxic from clean; vectors and softmax are trained
together by stochastic gradient descent. A word that never occurred shares
most of its n-grams with words that did.

Labels are given for texts, not passages: training starts with the text's
label on each passage and then corrects those of toxic texts by what the model
itself says. The same average over a single word scores that word, and a text
is as toxic as its two worst words are on average. So a few words in a very long text count as
much as in a short one, while one odd word among clean ones doesn't decide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunesmith.llm.labelled import class_weights, fit_line, labelled_sample, sigmoid
from tunesmith.llm.text import BYTE_VALUES, LOWER, NOT_SPACE, byte_set, doc_texts, listed_slices, ragged, text_slices

#: n-gram lengths in bytes, edges included, and the number of vectors that they share.
SIZES, BUCKETS_LOG2 = (4, 5, 6), 18
DIMENSIONS = 4
PASSAGE_WORDS = 12
#: A word's average counts so many neutral n-grams besides its own, as short words have few.
NEUTRAL_GRAMS = 6

#: The most labelled texts of each class that a model is fitted on, and their bytes in all.
SAMPLE_ROWS, SAMPLE_BYTES = 2000, 2000 * 4096


#: Letters and digits, and all characters beyond ASCII.
LETTER = byte_set((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))


class Model(NamedTuple):
    grams: np.ndarray  # what each n-gram adds to the log odds
    slope: float  # from a text's worst words to its log odds
    offset: float


def passage_grams(data: np.ndarray, offsets: np.ndarray,
                  words: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """The n-grams of a slice, by passages of so many words.

    For each n-gram length their buckets and each passage's first one; and each passage's row.
    """
    data = LOWER[np.insert(data, offsets, ord(" "))]  # a space around every text
    edges = offsets + np.arange(len(offsets))
    # Signs belong to a word only between two of its letters.
    inside = LETTER[data]
    inside[1:-1] |= NOT_SPACE[data[1:-1]] & inside[:-2] & inside[2:]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, edges)
    nth = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
    passages = starts[nth % words == 0]
    row = np.searchsorted(edges, passages, "right") - 1
    # n-grams by start: white space only at their first and last byte.
    values = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)[np.where(inside, data, ord(" "))]
    code, found, places = values.copy(), [], []
    open_ = np.ones(len(data), bool)
    for size in range(2, max(SIZES) + 1):
        code = code[:-1] * np.uint32(0x9E3779B1) + values[size - 1:]
        open_ = open_[:len(code)] & inside[size - 2:][:len(code)] if size > 2 else open_[:len(code)]
        if size in SIZES:
            at = np.flatnonzero(open_)
            mixed = code[at] ^ (code[at] >> np.uint32(15))
            found.append((mixed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKETS_LOG2))
            places.append(at)
    # A passage begins with the space before its first word.
    cuts = [np.searchsorted(at, passages - 1) for at in places]
    return found, cuts, row


def passage_sums(values: np.ndarray, grams, cuts) -> tuple[np.ndarray, np.ndarray]:
    """For each passage the sum of its n-grams' ``values``, and their number."""
    total, many = 0.0, 0
    for bucket, cut in zip(grams, cuts):
        sums = np.concatenate([[0.0], np.cumsum(values[bucket], dtype=np.float64)])
        ends = np.append(cut[1:], len(bucket))
        total, many = total + sums[ends] - sums[cut], many + ends - cut
    return total, many


def worst_words(grams: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The average score of every text's two worst words, each at least 0.

    A text of one word has that word's score, and one without words has 0.
    """
    found, cuts, row = passage_grams(data, offsets, 1)
    total, many = passage_sums(grams, found, cuts)
    scores = np.maximum(total / (many + NEUTRAL_GRAMS), 0)
    worst, second = np.zeros((2, len(offsets) - 1))
    np.maximum.at(worst, row, scores)
    top = np.flatnonzero(scores == worst[row])
    scores[top[np.unique(row[top], return_index=True)[1]]] = 0  # the worst word itself, once
    np.maximum.at(second, row, scores)
    return (worst + second) / np.clip(np.bincount(row, minlength=len(worst)), 1, 2)


def fit(texts: list[str], toxic: np.ndarray, share: float, epochs: int = 6, batch: int = 512, rate: float = 0.5,
        seed: int = 7) -> Model:
    """Train vectors and softmax together on labelled texts; ``share`` of all labelled texts are toxic."""
    rng = np.random.default_rng(seed)
    buckets = 1 << BUCKETS_LOG2
    slices = []  # for each slice its n-grams, its passages' first ones, and their rows
    for first, data, offsets in listed_slices(texts):
        grams, cuts, row = passage_grams(data, offsets, PASSAGE_WORDS)
        slices.append((grams, [np.append(c, len(g)) for g, c in zip(grams, cuts)], first + row))
    row = np.concatenate([rows for _, _, rows in slices] or [np.zeros(0, int)])
    if not len(row) or len(set(toxic.tolist())) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Model(np.zeros(buckets, np.float32), 0.0, float(np.log(share / (1 - share))))
    # Passages are numbered through all slices.
    before = np.cumsum([0, *(len(rows) for _, _, rows in slices)])

    vectors = rng.normal(0, 0.1, (buckets, DIMENSIONS)).astype(np.float32)
    weights, bias = rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    seen = np.full((buckets, 1), 1e-4, np.float32)  # squared steps so far, for a rate of its own for each n-gram
    used = np.zeros(buckets, bool)
    label = toxic[row].astype(float)
    for epoch in range(epochs):
        if epoch >= 2:
            scores = vectors @ (weights[:, 1] - weights[:, 0]).astype(np.float32)
            sums = [passage_sums(scores, grams, [c[:-1] for c in cuts]) for grams, cuts, _ in slices]
            odds = np.concatenate([total / np.maximum(many, 1) for total, many in sums]) + bias[1] - bias[0]
            worst = np.full(len(texts), -np.inf)
            np.maximum.at(worst, row, odds)
            label = toxic[row] * ((odds > 0) | (odds == worst[row])).astype(float)
        part_toxic = min(max(label.mean(), 0.01), 0.5)
        for k in rng.permutation(len(slices)):
            grams, cuts, rows = slices[k]
            for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
                many = [c[part + 1] - c[part] for c in cuts]
                f = np.concatenate([g[ragged(c[part], n)] for g, c, n in zip(grams, cuts, many)])
                own = np.concatenate([np.repeat(np.arange(len(part)), n) for n in many])
                total = np.maximum(sum(many), 1)[:, None]
                mean = np.stack([np.bincount(own, vectors[f, d], len(part)) for d in range(DIMENSIONS)], axis=1) / total
                logits = mean @ weights + bias
                y = label[before[k] + part]
                error = (sigmoid(logits[:, 1] - logits[:, 0]) - y) \
                    * np.where(y > 0, 0.5 / part_toxic, 0.5 / (1 - part_toxic))
                both = np.stack([-error, error], axis=1)
                back = (both @ weights.T) / total
                weights -= rate * mean.T @ both / len(part)
                bias -= 0.1 * rate * both.mean(axis=0)
                step = np.stack([np.bincount(f, back[own, d], buckets) for d in range(DIMENSIONS)], axis=1)
                seen += (step ** 2).sum(axis=1, keepdims=True)
                vectors -= rate * step / np.sqrt(seen)
                used[f] = True
    scores = (vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32)
    scores[~used] = 0  # an n-gram that never occurred says nothing
    # The sample has more toxic texts than there are: weigh both classes as they occur.
    worst = np.concatenate([worst_words(scores, data, offsets) for _, data, offsets in listed_slices(texts)])
    return Model(scores, *fit_line(worst, toxic, class_weights(toxic, share)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    It is fitted on at most ``SAMPLE_ROWS`` whole texts of each class, of
    ``SAMPLE_BYTES`` together. With no labels, or only one class, all texts get the same score.
    """
    return fit(*labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_BYTES))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic, of every document.

    A null or empty text is scored as a text without a toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches):
        grams, slope, offset = shared.value
        for rows, data, offsets in text_slices(batches):
            found = sigmoid(slope * worst_words(grams, data, offsets) + offset)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return doc_texts(docs).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text has a score of at least ``threshold``.

    Rows are scored and left out in one pass, each by its own text: ids may be
    missing or shared, and further columns may have any name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(fit_toxicity(docs, labels)))

    def keep(batches):
        grams, slope, offset = shared.value
        for rows, data, offsets in text_slices(batches):
            yield rows.filter(pa.array(sigmoid(slope * worst_words(grams, data, offsets) + offset) < threshold))

    return docs.mapInArrow(keep, docs.schema)
