"""Align the tokens that two tokenizers cut the same texts into.

Both tokenizers cover a text's bytes without gaps.  Where a token of each ends
at the same byte, the text is cut into groups; the tokens of a group are linked.
Links that many documents share show which tokens stand for each other.

All texts of a batch are merged in lockstep: a vector of pointers, one pair for
each stretch of text, moves over the token ends of both tokenizers at once.
Stretches that are done leave the vector.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.byte_encoding import load_byte_encoding
from dormancy.sources.workspace import stored

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Bytes of text merged at once, unless a single text is longer, and in one stretch.
BLOCK_BYTES, STRETCH_BYTES = 1 << 20, 1 << 11
#: Links of a larger group are counted for each two ids, not written out one by one.
WRITTEN_LINKS = 1 << 12
#: Frequent links that are sent to all tasks, at most.
COMMON_LINKS = 1 << 18


class PieceEncoding:
    """Ids of a ``sentencepiece`` model, which puts a space before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        ids = range(self._model.get_piece_size())
        #: The bytes of each token id; those that stand for one byte are named for it.
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, self._model.id_to_piece(list(ids)), strict=True)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@cache
def load_piece_encoding(path: str) -> PieceEncoding:
    """The encoding of a model file, once for each process."""
    return PieceEncoding(path)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of both sides that end at the same byte.

    ``stretches`` are the bounds between which pointers move; any will do.
    """
    a, b = (np.searchsorted(ends, stretches[:-1], "right") for ends in (a_ends, b_ends))
    a_stop, b_stop = (np.searchsorted(ends, stretches[1:], "right") for ends in (a_ends, b_ends))
    cuts = [np.zeros((2, 0), dtype=np.int64)]
    while True:
        open_ = (a < a_stop) & (b < b_stop)
        if not open_.all():
            a, b, a_stop, b_stop = a[open_], b[open_], a_stop[open_], b_stop[open_]
        if not len(a):
            break
        a_end, b_end = a_ends[a], b_ends[b]
        same = a_end == b_end
        cuts.append(np.stack([a[same], b[same]]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
    a_cuts, b_cuts = np.concatenate(cuts, axis=1)
    return np.sort(a_cuts), np.sort(b_cuts)


class Groups:
    """The groups of a block of texts; tokens of both sides are numbered through."""

    def __init__(self, a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray):
        self.a_ids, self.b_ids = a_ids, b_ids
        self.a_bounds, self.b_bounds = (np.concatenate([[0], cuts + 1]) for cuts in (a_cuts, b_cuts))
        self.n_a, self.n_b = np.diff(self.a_bounds), np.diff(self.b_bounds)
        self.n_links = self.n_a * self.n_b

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, link and number of times of all links.  A link is both ids in one number."""
        group = np.flatnonzero(self.n_links <= WRITTEN_LINKS)
        n = self.n_links[group]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        group = np.repeat(group, n)
        a = self.a_ids[self.a_bounds[group] + at // self.n_b[group]]
        b = self.b_ids[self.b_bounds[group] + at % self.n_b[group]]
        found = [(group, a << 32 | b, np.ones(len(group), dtype=np.int64))]
        for g in np.flatnonzero(self.n_links > WRITTEN_LINKS):
            a, a_times = np.unique(self.a_ids[self.a_bounds[g] : self.a_bounds[g + 1]], return_counts=True)
            b, b_times = np.unique(self.b_ids[self.b_bounds[g] : self.b_bounds[g + 1]], return_counts=True)
            links = (a[:, None] << 32 | b).ravel()
            found.append((np.full(len(links), g), links, np.outer(a_times, b_times).ravel()))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def written(self, groups: np.ndarray) -> list[str]:
        """The ids of each text's groups, as ``a1,a2|b1;a3|b2,b3``; ``groups``
        holds the bounds of the texts."""
        of_a, of_b = np.repeat(np.arange(len(self.n_a)), self.n_a), np.repeat(np.arange(len(self.n_b)), self.n_b)
        marks = np.zeros(len(of_a) + len(of_b), dtype=np.int64)
        marks[np.arange(len(of_a)) + self.b_bounds[of_a]] = self.a_ids * 3
        marks[np.arange(len(of_b)) + self.a_bounds[of_b + 1]] = self.b_ids * 3
        marks[self.a_bounds[1:] + self.b_bounds[:-1] - 1] += 1
        marks[self.a_bounds[1:] + self.b_bounds[1:] - 1] += 2
        names = _marked_ids(int(marks.max(initial=0)) // 3 + 1)
        bounds = (self.a_bounds + self.b_bounds)[groups]
        return ["".join(map(names.__getitem__, marks[i:j].tolist()))[:-1] for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


_names: list[str] = []


def _marked_ids(n: int) -> list[str]:
    """Decimal ids, each with what may come after it."""
    for i in range(len(_names) // 3, n):
        _names.extend(f"{i}{mark}" for mark in ",|;")
    return _names


def _encoded(texts: list[str], byte_path: str, piece_path: str) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Token ids of both sides, and how many bytes they cover, for each text."""
    a_side, b_side = load_byte_encoding(byte_path), load_piece_encoding(piece_path)
    a_all, b_all, sizes = [], [], []
    for text, b in zip(texts, b_side.encode(texts), strict=True):
        spaced = " " + text
        a = a_side.encode(spaced) if text else []
        data = spaced.encode() if text else b""
        if b"".join(map(a_side.pieces.__getitem__, a)) != data or b"".join(map(b_side.pieces.__getitem__, b)) != data:
            a, b, data = [], [], b""
        a_all.append(np.array(a, dtype=np.int64))
        b_all.append(np.array(b, dtype=np.int64))
        sizes.append(len(data))
    return a_all, b_all, np.array(sizes, dtype=np.int64)


def _align(texts: list[str], byte_path: str, piece_path: str) -> dict[str, pa.Array]:
    a_all, b_all, sizes = _encoded(texts, byte_path, piece_path)
    a_ids, b_ids = np.concatenate(a_all), np.concatenate(b_all)
    a_ends = np.cumsum(_lengths(load_byte_encoding, byte_path)[a_ids])
    b_ends = np.cumsum(_lengths(load_piece_encoding, piece_path)[b_ids])
    ends = np.cumsum(sizes)
    stretches = np.unique(np.concatenate([[0], ends, np.arange(0, ends[-1], STRETCH_BYTES)]))
    a_cuts, b_cuts = common_ends(a_ends, b_ends, stretches)
    groups = Groups(a_ids, b_ids, a_cuts, b_cuts)

    # Each text ends with a cut, so its groups are those that end within it.
    bounds = np.concatenate([[0], np.searchsorted(a_ends[a_cuts], ends, "right")])
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    group, links, times = groups.links()
    order = np.lexsort((links, text_of[group]))
    text, links, times = text_of[group][order], links[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], (links[1:] != links[:-1]) | (text[1:] != text[:-1])])[: len(links)])
    times = np.add.reduceat(times, new) if len(new) else times
    offsets = pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32))
    n_links = np.concatenate([[0], np.cumsum(groups.n_links)])
    return {
        "n_a": pa.array([len(x) for x in a_all], pa.int64()),
        "n_b": pa.array([len(x) for x in b_all], pa.int64()),
        "n_groups": pa.array(np.diff(bounds)),
        "n_links": pa.array(np.diff(n_links[bounds])),
        "groups": pa.array(groups.written(bounds), pa.string()),
        "links": pa.ListArray.from_arrays(offsets, pa.array(links[new])),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times)),
    }


@cache
def _lengths(load, path: str) -> np.ndarray:
    return np.array([len(piece) for piece in load(path).pieces], dtype=np.int64)


def align_tokens(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every document's text, with a space before it.

    ``byte_path`` is a byte-level vocabulary of ``tokenizers``, side a, and
    ``piece_path`` a model of ``sentencepiece``, side b.  Returns one row for each
    document: doc_id, n_a and n_b (tokens), n_groups, n_links, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), ``links`` (different ones, the a id in the upper half
    of the number) and ``times`` (how often the text has each).

    Texts that are null, empty or changed by a tokenizer have no tokens: zeros
    and empty values.  Other columns are ignored, repeated rows are aligned each,
    and an empty table gives an empty result.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            first = size = 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= BLOCK_BYTES or i == len(texts) - 1:
                    columns = _align(texts[first : i + 1], byte_path, piece_path)
                    doc_ids = batch["doc_id"].slice(first, i + 1 - first)
                    yield pa.RecordBatch.from_arrays([doc_ids, *columns.values()], names=["doc_id", *columns])
                    first, size = i + 1, 0

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align,
        f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>",
    )


def counted_links(aligned: DataFrame) -> DataFrame:
    """(link, held, best): how many documents have each link, and whether that is
    the most of all links of its a id."""
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("held")), "link_counts")
    counts = counts.withColumn("a", F.shiftright("link", 32))
    most = counts.groupBy("a").agg(F.max("held").alias("most"))
    return counts.join(most, "a").select("link", "held", (F.col("held") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add to each row how good its links are over all rows.

    ``aligned`` is a stored table with ``links``, ``times`` and a unique ``row``.
    Adds n_best, its links that are the most frequent of their a id, and
    count_sum, the numbers of documents that have each of its links.

    Links that many documents have are looked up in a table of bounded size on
    every machine, so only rare ones are shuffled.
    """
    rated = stored(counted_links(aligned), "rated_links")
    threshold = (rated.agg(F.sum("held")).first()[0] or 0) // COMMON_LINKS
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", "x.links", "x.times")
    links = links.withColumnRenamed("links", "link")
    looked_up = links.join(F.broadcast(rated.where(F.col("held") > threshold)), "link", "left")
    common = looked_up.where("held is not null")
    rare = looked_up.where("held is null").drop("held", "best").join(rated.where(F.col("held") <= threshold), "link")
    sums = common.unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    )
    zeros = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}
    return aligned.drop("links", "times").join(sums, "row", "left").withColumns(zeros).drop("row")


def align_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Align two public tokenizers over the documents of a folder of tables, with
    a digest of the groups.  TOKENIZER_DIR names the folder of the tokenizers."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = align_tokens(spark.read.parquet(f"{tables}/documents.parquet"), *paths)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    return rate_links(stored(aligned, "aligned_tokens"))
