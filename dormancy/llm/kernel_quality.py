"""Quality scores from document statistics, by a Gaussian-kernel ridge.

Each document is reduced to a few statistics of its text.  Random Fourier
features approximate a Gaussian kernel over them, the normal equations of a
ridge regression are summed over partitions, and an isotonic fit turns the
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.learning import isotonic_steps, label_fold, labelled_ids
from dormancy.llm.quality_rules import text_statistics
from dormancy.llm.text_arrays import SPACE, TextBlock, mix, occurrence, text_blocks
from dormancy.sources.workspace import stored

#: One row in this many folds is held out from learning.
FOLDS = 5
#: Documents with at least this score count as good.
THRESHOLD = 0.3

N_FREQUENCIES = 160
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
#: Parts of the training rows whose scores come from a model fitted without them.
PARTS = 4
#: Tasks that add up the equations of all partitions before the last sum.
SUM_TASKS = 8

_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digits": (_BYTE >= 48) & (_BYTE <= 57),
    "symbols": np.isin(_BYTE, list(b"#*$%&|<>{}[]\\^~@=+_")),
    "exclamations": _BYTE == 33,
    "pipes": _BYTE == 124,
    "stops": np.isin(_BYTE, list(b".?;:")),
    "commas": _BYTE == 44,
    "spaces": SPACE,
}
STATISTICS = (
    "log_words", "word_length", "log_lines", "line_length", *_CLASSES, "duplicate_lines",
    "repeated_windows", "distinct_words", "doubled_words",
)


def document_statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` for each text of a block."""
    counts = text_statistics(block)
    words = np.maximum(1, counts["n_words"])
    size = np.maximum(1, np.diff(block.bounds))
    starts, ends, firsts = block.words()
    text = np.repeat(np.arange(block.n), np.diff(firsts))
    hashes = block.hashes(starts, ends)
    distinct = occurrence(mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))) == 0
    doubled = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    line_firsts = block.runs(block.data != 10)[2]
    lines = np.maximum(1, np.diff(line_firsts))
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            np.minimum(counts["word_chars"] / words, 40) / 4,
            np.log1p(lines),
            np.log1p(size / lines),
            *(np.sqrt(block.per_text(table[block.data]) / size) * 4 for table in _CLASSES.values()),
            counts["n_dup_lines"] / lines * 3,
            counts["n_repeat_words"] / words * 3,
            np.bincount(text[distinct], minlength=block.n) / words * 3,
            np.bincount(text[1:][doubled], minlength=block.n) / words * 3,
        ],
        axis=1,
    )


def fourier_features(statistics: np.ndarray) -> np.ndarray:
    """Cosines whose products approximate a Gaussian kernel, and a constant."""
    draws = np.random.default_rng(7)
    frequencies = draws.normal(0, 1 / KERNEL_WIDTH, (statistics.shape[1], N_FREQUENCIES))
    phases = draws.uniform(0, 2 * np.pi, N_FREQUENCIES)
    waves = np.cos(statistics @ frequencies + phases) * np.sqrt(2 / N_FREQUENCIES)
    return np.concatenate([waves, np.ones((len(statistics), 1))], axis=1)


def statistics_table(documents: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                rows = document_statistics(block).astype(np.float32)
                lists = pa.ListArray.from_arrays(
                    np.arange(block.n + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first : first + block.n], lists], names=["doc_id", "statistics"]
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {key}, statistics array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


@dataclass
class KernelRidge:
    """Ridge weights over Fourier features, and the calibration of scores."""

    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        raw = fourier_features(statistics) @ self.weights
        return np.clip(np.interp(raw, self.knots, self.values), 0, 1)


def _equation_sums(training: DataFrame) -> np.ndarray:
    """Normal equations of each part, summed within partitions, then by
    ``SUM_TASKS`` tasks, so the driver gets as many matrices at any size."""
    width = N_FREQUENCIES + 2

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PARTS, width, width))
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([fourier_features(_matrix(batch["statistics"])), batch["label"].to_numpy()])
                part = batch["part"].to_numpy()
                for k in range(PARTS):
                    total[k] += rows[part == k].T @ rows[part == k]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_py()) for batch in batches for x in batch["sums"])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    partials = training.mapInArrow(partial, "sums binary").repartition(SUM_TASKS).mapInArrow(add, "sums binary")
    total = sum(np.frombuffer(row.sums) for row in partials.collect())
    return np.reshape(total, (PARTS, width, width)) if isinstance(total, np.ndarray) else np.zeros((PARTS, width, width))


def _solve(equations: np.ndarray) -> np.ndarray:
    left, right = equations[:-1, :-1], equations[:-1, -1]
    penalty = RIDGE * max(1.0, left[-1, -1]) / len(left) * np.eye(len(left))
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(left + penalty, right)


def fit_kernel_ridge(training: DataFrame) -> KernelRidge:
    """Fit on rows of (doc_id, statistics, label), all of them.

    Calibration uses scores of models that did not see the row.  Without
    rows, every document scores 0.5.
    """
    training = training.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    sums = _equation_sums(training)
    total = sums.sum(axis=0)
    if not total[-2, -2]:
        return KernelRidge(np.zeros(N_FREQUENCIES + 1), np.zeros(1), np.full(1, 0.5))
    others = np.stack([_solve(total - sums[k]) for k in range(PARTS)])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.einsum("ij,ij->i", fourier_features(_matrix(batch["statistics"])), others[batch["part"].to_numpy()])
                bins = np.round(np.clip(raw, -1, 2) * 500).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(bins), batch["label"]], names=["bin", "label"])

    binned = training.mapInArrow(unseen, "bin int, label int").groupBy("bin")
    bins = binned.agg(F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("bin").toPandas()
    knots, values = isotonic_steps(bins["bin"].to_numpy() / 500, bins["share"].to_numpy(float), bins["n"].to_numpy(float))
    return KernelRidge(_solve(total), knots, values)


def classify_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted class.

    Labels are learned only from documents outside the held-out fold.  One row
    per input row; a null or empty text is scored by its empty statistics.
    Other input columns are ignored, and an empty table gives an empty result.
    """
    statistics = stored(statistics_table(documents), "kernel_quality")
    training = (
        statistics.join(labelled_ids(labels, "quality"), "doc_id")
        .where(label_fold(F.col("doc_id"), FOLDS) != 0)
        .select("doc_id", "statistics", "label")
    )
    model = fit_kernel_ridge(training)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(_matrix(batch["statistics"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(label_fold(F.col("doc_id"), FOLDS) == 0, F.lit(False))
    return statistics.withColumn("held_out", held_out).mapInArrow(
        score, f"doc_id {key}, held_out boolean, score double, predicted int"
    )


def score_kernel_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of a folder of tables for quality."""
    return classify_quality(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    )
