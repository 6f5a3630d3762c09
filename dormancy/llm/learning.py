"""What the text classifiers share: labelled samples, sparse rows, calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo the folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_ids(labels: DataFrame, target: str, max_rows: int | None = None) -> DataFrame:
    """Distinct labelled documents as (doc_id, label).

    Rows with a null id or label are left out, and a document labelled more
    than once counts with its highest label.  ``max_rows`` bounds the sample;
    rows are then chosen by a hash of their id, so reruns agree.
    """
    rows = (
        labels.select(F.col("doc_id"), F.col(target).cast("int").alias("label"))
        .where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    if max_rows is None:
        return rows
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


class SparseRows:
    """Rows of (column, value) pairs end to end; every row has at least one."""

    def __init__(self, columns: list[np.ndarray], values: list[np.ndarray]):
        sizes = np.array([len(c) for c in columns])
        self.columns = np.concatenate(columns)
        self.values = np.concatenate(values)
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.sizes = sizes

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.columns] * self.values, self.starts)

    def transposed_dot(self, residuals: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, np.repeat(residuals, self.sizes) * self.values, width)


class Adam:
    """Gradient steps of adaptive size on a list of arrays."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9**self.step)) / (np.sqrt(s / (1 - 0.999**self.step)) + 1e-8)


def platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into calibrated probabilities."""
    slope = offset = 0.0
    positives = labels.sum()
    goal = np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2))
    scale = max(1e-9, float(np.abs(logits).max(initial=0)))
    x = np.stack([logits / scale, np.ones(len(logits))])
    for _ in range(50):
        p = sigmoid(slope * x[0] + offset)
        hessian = (x * (p * (1 - p) + 1e-9)) @ x.T + 1e-3 * np.eye(2)
        change = np.linalg.solve(hessian, x @ (p - goal) + 1e-3 * np.array([slope, offset]))
        slope, offset = slope - change[0], offset - change[1]
    return slope / scale, offset


def isotonic_steps(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of labels to scores: knots and their values.

    Adjacent blocks that would decrease are pooled; between knots the fitted
    values are interpolated.
    """
    order = np.argsort(scores, kind="stable")
    blocks: list[list[float]] = []
    for x, y, w in zip(scores[order], labels[order], weights[order], strict=True):
        blocks.append([y * w, w, x * w])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    total = np.array(blocks)
    return total[:, 2] / total[:, 1], total[:, 0] / total[:, 1]
