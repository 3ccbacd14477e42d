"""Bounded samples of labelled documents to fit a classifier on, and log odds as probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunesmith.llm.text import doc_texts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    max_bytes: int) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels of at most ``rows`` documents of each class, and the share of label 1 among all ``labels``.

    ``labels`` has ``doc_id`` and a column ``label`` of 0 and 1; nulls are left
    out. The sample takes the smallest hashes of ``doc_id``, so it is the same in
    every run. Texts are whole, however long; of each class they are taken as long
    as they have at most ``max_bytes`` together, and at least one is.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").dropDuplicates(["id"])
    share = known.agg(F.avg("label")).first()[0]
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows) for k in (0, 1)]
    found = doc_texts(docs).join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("id"))
    sizes = found.groupBy("doc_id", "label").agg(F.sum(F.octet_length("text")).alias("size")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    ids = [i for k in (0, 1) for i in fitting([(r["doc_id"], r["size"]) for r in sizes if r["label"] == k], max_bytes)]
    if len(ids) < len(sizes):
        found = found.where(F.col("doc_id").isin(ids))
    sample = found.select("doc_id", "text", "label").toArrow().sort_by("doc_id")
    return sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.int64), 0.5 if share is None else float(share)


def fitting(sizes: list[tuple[int, int]], room: int) -> list[int]:
    """The ids, of pairs of an id and its size, that fit into ``room`` one after the other; the smallest if none does."""
    found = []
    for i, size in sizes:
        if size <= room:
            found.append(i)
            room -= size
    return found or [i for i, _ in sorted(sizes, key=lambda pair: pair[1])[:1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def class_weights(y: np.ndarray, share: float) -> np.ndarray:
    """Weights under which a sample has ``share`` of label 1."""
    return np.where(y > 0, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))


def fit_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds of ``y`` on ``x``, by Newton's method with a little shrinkage."""
    scale = float(np.abs(x).max(initial=0)) or 1.0
    z = np.stack([x / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(100):
        p = sigmoid(z @ w)
        slope = z.T @ (weight * (y - p)) - 1e-2 * w
        w += np.clip(np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(2), slope), -2, 2)
    return float(w[0]) / scale, float(w[1])
