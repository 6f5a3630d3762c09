"""Quality rules: text statistics and a calibrated n-gram classifier.

A document is kept when it passes two fixed rules on its words and a logistic
regression over hashed word and character n-grams, trained on rows labelled
for quality, finds it likely enough to be good text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.learning import Adam, SparseRows, labelled_ids, platt_scaling, sigmoid
from dormancy.llm.text_arrays import SPACE, TextBlock, mix, occurrence, text_blocks

SYMBOLS = b"#*$%&|<>"
BUCKETS = 1 << 18

MIN_WORDS = 50
#: Share of words that may stand in repeated three-word windows, in percent.
MAX_REPEAT_PERCENT = 50
#: Least probability of good quality for a document to be kept.
MIN_PROBABILITY = 0.5
#: Labelled rows that the classifier is trained on, at most.
MAX_TRAINING_ROWS = 6000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts named in ``STATISTICS``, for each text of a block."""
    data = block.data
    starts, ends, firsts = block.words()
    n_words = np.diff(firsts)
    text_of_word = np.repeat(np.arange(block.n, dtype=np.uint64), n_words)

    line_starts, line_ends, line_firsts = block.runs(data != 10)
    inked = np.concatenate([[0], np.cumsum(~SPACE[data])])
    with_word = inked[line_ends] > inked[line_starts]
    text_of_line = np.repeat(np.arange(block.n, dtype=np.uint64), np.diff(line_firsts))[with_word]
    lines = block.hashes(line_starts[with_word], line_ends[with_word])
    repeated_line = occurrence(mix(lines + mix(text_of_line + np.uint64(1)))) > 0

    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts) >= 3:
        words = block.hashes(starts, ends)
        windows = mix(words[:-2] + mix(words[1:-1] + mix(words[2:] + text_of_word[2:])))
        inside = np.flatnonzero(text_of_word[:-2] == text_of_word[2:])
        windows = windows[inside]
        ranked = np.sort(windows)
        twice = ranked[1:][ranked[1:] == ranked[:-1]]
        if len(twice):
            at = np.minimum(np.searchsorted(twice, windows), len(twice) - 1)
            found = inside[twice[at] == windows]
            for k in range(3):
                repeated[found + k] = True

    return {
        "n_words": n_words,
        "word_chars": block.per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_text(_IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(text_of_line[repeated_line].astype(np.int64), minlength=block.n),
        "n_repeat_words": np.bincount(text_of_word[repeated].astype(np.int64), minlength=block.n),
    }


def _gram_buckets(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of words, word pairs and three-byte grams, each kind with
    the index of every text's first gram (one more entry than texts).

    Pairs and grams that reach into the next text belong to no text.
    """
    starts, ends, firsts = block.words()
    words = block.hashes(starts, ends)
    pairs = mix(words[:-1] + mix(words[1:])) if len(words) > 1 else words[:0]
    data = block.data.astype(np.uint32)
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16 if len(data) > 2 else data[:0]
    return [
        ((words >> np.uint64(46)).astype(np.int64), firsts),
        ((pairs >> np.uint64(46)).astype(np.int64), firsts),
        (((grams + 1) * np.uint32(0x9E3779B1) >> np.uint32(14)).astype(np.int64), block.bounds),
    ]


_OVERHANG = (0, 1, 2)
#: Mean gram weights are small; this brings logits to a usual range.
_GAIN = 20.0


def _gram_rows(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct buckets and each one's share of its kind."""
    kinds = _gram_buckets(block)
    for i in range(block.n):
        parts, shares = [], []
        for (buckets, firsts), overhang in zip(kinds, _OVERHANG, strict=True):
            found, counts = np.unique(buckets[firsts[i] : max(firsts[i], firsts[i + 1] - overhang)], return_counts=True)
            parts.append(found)
            shares.append(counts / max(1, counts.sum()) * _GAIN)
        yield np.concatenate(parts).astype(np.uint32), np.concatenate(shares).astype(np.float32)


@dataclass
class GramClassifier:
    """Logistic regression over gram shares, with calibrated output."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def logits(self, block: TextBlock) -> np.ndarray:
        total = np.full(block.n, self.bias)
        for (buckets, firsts), overhang in zip(_gram_buckets(block), _OVERHANG, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
            last = np.maximum(firsts[:-1], firsts[1:] - overhang)
            last, first = np.minimum(last, len(sums) - 1), np.minimum(firsts[:-1], len(sums) - 1)
            total += _GAIN * (sums[last] - sums[first]) / np.maximum(1, last - first)
        return total

    def probabilities(self, block: TextBlock) -> np.ndarray:
        return sigmoid(self.slope * self.logits(block) + self.offset)


def train_gram_classifier(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> GramClassifier:
    """Train on up to ``max_rows`` labelled documents.

    An id that stands on several rows counts once, with its smallest text.  A fifth of them is held back to calibrate the probabilities.  With fewer
    than two classes, every document gets the share of good labels.
    """
    sample = labelled_ids(labels, "quality", max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                rows = list(_gram_rows(block))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first : first + block.n],
                        batch["label"][first : first + block.n],
                        pa.array([c.tobytes() for c, _ in rows], pa.binary()),
                        pa.array([v.tobytes() for _, v in rows], pa.binary()),
                    ],
                    names=["doc_id", "label", "buckets", "shares"],
                )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, label int, buckets binary, shares binary"
    rows = texts.mapInArrow(grams, schema).toPandas().sort_values("doc_id", kind="stable")
    rows = rows[rows["buckets"].str.len() > 0]
    labels_ = rows["label"].to_numpy(dtype=float)
    if len(set(labels_)) < 2:
        share = np.clip(labels_.mean() if len(labels_) else 1.0, 1e-3, 1 - 1e-3)
        return GramClassifier(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))), 1.0, 0.0)
    columns = [np.frombuffer(b, np.uint32) for b in rows["buckets"]]
    values = [np.frombuffer(b, np.float32) for b in rows["shares"]]
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels_[held])) < 2:
        held[:] = False
    fit, check = np.flatnonzero(~held), np.flatnonzero(held if held.any() else ~held)
    x = SparseRows([columns[i] for i in fit], [values[i] for i in fit])
    weights, bias = np.zeros(BUCKETS), np.zeros(1)
    steps = Adam([weights, bias], rate=0.05)
    for _ in range(60):
        residuals = (sigmoid(x.dot(weights) + bias) - labels_[fit]) / len(fit)
        steps.update([x.transposed_dot(residuals, BUCKETS) + 1e-6 * weights, residuals.sum(keepdims=True)])
    logits = SparseRows([columns[i] for i in check], [values[i] for i in check]).dot(weights) + bias
    slope, offset = platt_scaling(logits, labels_[check])
    return GramClassifier(weights.astype(np.float32), float(bias[0]), slope, offset)


def apply_quality_rules(
    documents: DataFrame, classifier: GramClassifier, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Statistics, verdict of the fixed rules, probability and final verdict.

    One row per input row; other input columns are ignored.  A null or empty
    text has no words and fails the fixed rules.  Repeated rows are scored
    alike, and an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                counts = text_statistics(block)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
                )
                probability = classifier.probabilities(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first : first + block.n],
                        *(pa.array(counts[name], pa.int64()) for name in STATISTICS),
                        pa.array(failed),
                        pa.array(~failed & (probability >= min_probability)),
                        pa.array(probability, pa.float64()),
                    ],
                    names=["doc_id", *STATISTICS, "base_failed", "kept", "probability"],
                )

    counts = ", ".join(f"{name} long" for name in STATISTICS)
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {key}, {counts}, base_failed boolean, kept boolean, probability double"
    )


def score_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the rules to every document of a folder of tables."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    classifier = train_gram_classifier(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return apply_quality_rules(documents, classifier)
