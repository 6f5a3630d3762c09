"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings.  Besides a weight for each term, the
model learns a short vector for each, whose products weigh pairs of terms: an
insult beside the mention of a group can count for more than both alone.

Terms that separate the classes are learned first.  Then every term that recurs
gets factors for what is left, as a pair can be toxic whose terms are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.learning import Adam, label_fold, labelled_ids, sigmoid
from dormancy.llm.text_arrays import TextBlock, text_blocks

#: The fold of this many that is held out from learning.
FOLDS, HELD_OUT = 4, 2
#: Documents with at least this score count as toxic.
THRESHOLD = 0.3
#: Labelled rows that the model is trained on, at most.
MAX_TRAINING_ROWS = 10_000

BUCKET_BITS = 20
#: Terms that tell the classes apart best, at most, and how clearly they must.
MAX_TERMS, MIN_SEPARATION = 4096, 3.0
#: Bytes of the word beginnings that count as terms of their own.
BEGINNINGS = (4, 5, 6)
FACTORS = 6
PASSES = 30
#: Batches that the factors of all terms are fitted on, and the length a text's terms are scaled to.
PAIR_STEPS, PAIR_LENGTH = 480, 3.0

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _term_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all terms of a block, and the text each belongs to."""
    starts, ends, firsts = block.runs(_IN_WORD[block.data])
    text = np.repeat(np.arange(block.n), np.diff(firsts))
    shift = np.uint64(64 - BUCKET_BITS)
    buckets, texts = [block.hashes(starts, ends) >> shift], [text]
    for length in BEGINNINGS:
        longer = ends - starts > length
        head = block.hashes(starts[longer], starts[longer] + length)
        buckets.append((head ^ np.uint64(length << 50)) >> shift)
        texts.append(text[longer])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(texts)


def _distinct(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(texts << BUCKET_BITS | keys)
    return pairs & ((1 << BUCKET_BITS) - 1), pairs >> BUCKET_BITS


def _lower_blocks(texts: pa.Array) -> Iterator[tuple[int, TextBlock]]:
    return text_blocks(pc.utf8_lower(texts))


@dataclass
class PairFactors:
    """Factors of all recurring terms; ``terms`` maps a hash bucket to its row, or to -1."""

    terms: np.ndarray
    factors: np.ndarray

    def known(self, buckets: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms = self.terms[buckets]
        return terms[terms >= 0], texts[terms >= 0]

    def forward(self, terms: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits of n texts, the sums of their factors, and the scale of each term."""
        scale = (PAIR_LENGTH / np.sqrt(np.maximum(np.bincount(texts, minlength=n), 1)))[texts]
        scaled = self.factors[terms] * scale[:, None]
        sums = np.stack([np.bincount(texts, scaled[:, k], n) for k in range(FACTORS)], axis=1)
        return 0.5 * ((sums**2).sum(axis=1) - np.bincount(texts, (scaled**2).sum(axis=1), n)), sums, scale

    def fit(self, found: list[np.ndarray], labels: np.ndarray, logits: np.ndarray) -> None:
        """Minimise the log loss that ``logits`` leave, with smaller and smaller steps."""
        draws = np.random.default_rng(3)
        steps = Adam([self.factors], rate=0.02)
        size, done = max(16, min(256, len(labels) // 16)), 0
        while done < PAIR_STEPS:
            for chosen in np.array_split(draws.permutation(len(labels)), max(1, len(labels) // size)):
                steps.rate = 0.02 * max(0.0, 1 - done / PAIR_STEPS)
                done += 1
                rows = np.repeat(np.arange(len(chosen)), [len(found[i]) for i in chosen])
                t, rows = self.known(np.concatenate([found[i] for i in chosen]), rows)
                z, sums, scale = self.forward(t, rows, len(chosen))
                r = ((sigmoid(z + logits[chosen]) - labels[chosen]) / len(chosen))[rows] * scale
                pull = r[:, None] * (sums[rows] - self.factors[t] * scale[:, None])
                n = len(self.factors)
                steps.update([np.stack([np.bincount(t, pull[:, k], n) for k in range(FACTORS)], axis=1) + 1e-3 * self.factors])


@dataclass
class FactorizationMachine:
    """``terms`` maps a hash bucket to its row of weights, or to -1."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    pairs: PairFactors

    def logits(self, terms: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Of n texts, given as (term, text) pairs without repeats."""
        return self._forward(terms, texts, n)[0]

    def _forward(self, terms: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        sums = np.stack([np.bincount(texts, self.factors[terms, k], n) for k in range(FACTORS)], axis=1)
        squares = np.bincount(texts, (self.factors[terms] ** 2).sum(axis=1), n)
        z = self.bias + np.bincount(texts, self.weights[terms], n) + 0.5 * ((sums**2).sum(axis=1) - squares)
        return z, sums

    def fit(self, terms: np.ndarray, texts: np.ndarray, labels: np.ndarray, passes: int = PASSES) -> None:
        """Minimise the log loss in shuffled batches of documents."""
        draws = np.random.default_rng(3)
        firsts = np.searchsorted(texts, np.arange(len(labels) + 1))
        steps = Adam([self.bias, self.weights, self.factors], rate=0.02)
        size = max(16, min(256, len(labels) // 16))
        for _ in range(passes):
            order = draws.permutation(len(labels))
            for chosen in np.array_split(order, max(1, len(order) // size)):
                sizes = firsts[chosen + 1] - firsts[chosen]
                rows = np.repeat(np.arange(len(chosen)), sizes)
                at = np.arange(sizes.sum()) + np.repeat(firsts[chosen] - np.cumsum(sizes) + sizes, sizes)
                t = terms[at]
                z, sums = self._forward(t, rows, len(chosen))
                residual = (sigmoid(z) - labels[chosen]) / len(chosen)
                r = residual[rows]
                pull = r[:, None] * (sums[rows] - self.factors[t])
                n = len(self.weights)
                steps.update(
                    [
                        residual.sum(keepdims=True),
                        np.bincount(t, r, n) + 1e-5 * self.weights,
                        np.stack([np.bincount(t, pull[:, k], n) for k in range(FACTORS)], axis=1) + 1e-4 * self.factors,
                    ]
                )

    def scores(self, block: TextBlock) -> np.ndarray:
        buckets, texts = _distinct(*_term_buckets(block))
        terms = self.terms[buckets]
        z = self.logits(terms[terms >= 0], texts[terms >= 0], block.n)
        return sigmoid(z + self.pairs.forward(*self.pairs.known(buckets, texts), block.n)[0])


def _separation(found: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How many standard errors apart each bucket's shares of the two classes are.

    ``found`` holds the distinct buckets of each document; they are counted a
    few hundred documents at a time.
    """
    held, in_ones = np.zeros((2, 1 << BUCKET_BITS))
    for k in range(0, len(found), 256):
        buckets = np.concatenate(found[k : k + 256])
        toxic = np.repeat(labels[k : k + 256], [len(b) for b in found[k : k + 256]])
        held += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        in_ones += np.bincount(buckets, toxic, 1 << BUCKET_BITS)
    ones, zeros = max(1, labels.sum()), max(1, len(labels) - labels.sum())
    share = (held + 0.5) / (len(labels) + 1)
    spread = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    return np.where(held >= 2, np.abs(in_ones / ones - (held - in_ones) / zeros) / spread, 0)


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Train on up to ``max_rows`` labelled documents outside the held-out fold.

    An id that stands on several rows counts once, with its smallest text.
    """
    learnable = labels.where(label_fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    sample = labelled_ids(learnable, "toxic", max_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _lower_blocks(batch["text"]):
                buckets, owner = _distinct(*_term_buckets(block))
                cuts = np.searchsorted(owner, np.arange(block.n + 1))
                packed = [buckets[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first : first + block.n],
                        batch["label"][first : first + block.n],
                        pa.array(packed, pa.binary()),
                    ],
                    names=["doc_id", "label", "buckets"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(terms_of, f"doc_id {key}, label int, buckets binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    y = rows["label"].to_numpy(dtype=float)
    found = [np.frombuffer(b, np.uint32) for b in rows["buckets"]]
    separation = _separation(found, y)
    best = np.argsort(-separation, kind="stable")[:MAX_TERMS]
    best = best[separation[best] >= MIN_SEPARATION]
    terms = np.full(1 << BUCKET_BITS, -1, dtype=np.int16)
    terms[best] = np.arange(len(best))
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    start = np.random.default_rng(11).normal(0, 0.02, (max(1, len(best)), FACTORS))
    held = np.zeros(1 << BUCKET_BITS, dtype=np.int32)
    for buckets in found:
        held[buckets] += 1
    recurring = np.flatnonzero(held >= 2) if 0 < y.sum() < len(y) else np.zeros(0, dtype=np.int64)
    rows_of = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    rows_of[recurring] = np.arange(len(recurring))
    pairs = PairFactors(rows_of, np.random.default_rng(12).normal(0, 0.02, (len(recurring), FACTORS)))
    model = FactorizationMachine(terms, np.log([share / (1 - share)]), np.zeros(max(1, len(best))), start, pairs)
    if 0 < y.sum() < len(y):
        known = [np.unique(t[t >= 0]).astype(np.int64) for t in (terms[b] for b in found)]
        known, texts = np.concatenate(known), np.repeat(np.arange(len(y)), [len(t) for t in known])
        model.fit(known, texts, y)
        pairs.fit(found, y, model.logits(known, texts, len(y)))
    return model


def classify_toxicity(documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted class.

    One row per input row.  A null or empty text has no terms and gets the
    base rate.  Other input columns are ignored, repeated rows score alike,
    and an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _lower_blocks(batch["text"]):
                scores = model.scores(block)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first : first + block.n],
                        batch["held_out"][first : first + block.n],
                        pa.array(scores),
                        pa.array((scores >= threshold).astype(np.int32)),
                    ],
                    names=["doc_id", "held_out", "score", "predicted"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(label_fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out")
    return documents.select("doc_id", "text", held_out).mapInArrow(
        score, f"doc_id {key}, held_out boolean, score double, predicted int"
    )


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of a folder of tables for toxicity."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_toxicity_model(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return classify_toxicity(documents, model)


def drop_toxic_documents(documents: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    Null and empty texts get the base rate of toxic labels, repeated rows are
    judged alike, and an empty table gives an empty result.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _lower_blocks(batch["text"]):
                yield batch.slice(first, block.n).filter(pa.array(model.scores(block) < threshold))

    return documents.mapInArrow(keep, documents.schema)
