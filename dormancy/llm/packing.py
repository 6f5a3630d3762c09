"""Pack documents into sequences of fixed length for training.

The packing is planned on the histogram of piece lengths, which has at most as
many entries as a sequence has tokens, however many documents there are:

1. large lengths are put into groups of equal numbers, and each is rounded up
   to the longest of its group, which leaves few sizes;
2. sequences are composed from these sizes, as full as possible;
3. the actual lengths take the places of the rounded ones;
4. small lengths go where they fit best.

The plan says how many sequences of each composition there are.  Pieces then
find their places by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormancy.llm.byte_encoding import load_byte_encoding
from dormancy.sources.workspace import stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Lengths up to this share of a sequence count as small.
SMALL_SHARE = 1 / 16
#: Sizes that large lengths are rounded up to, at most.
LARGE_SIZES = 2048
#: Parts that the pieces of one length are ranked in, so none is one task's work.
RANK_PARTS = 512


def document_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, cut only where it is longer than a sequence.

    Returns (doc_id, piece, start, length, ids): ``ids`` are little-endian
    unsigned 32-bit integers, ending with the end-of-text id.  Of a cut
    document's pieces only the first may be shorter than a sequence.  A null
    text counts as empty and gives one piece with the end-of-text id alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_byte_encoding(tokenizer, read_special=True)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows: dict[str, list] = defaultdict(list)
                part = batch.slice(first, 256)
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    ids = np.array([*encoding.encode(text or ""), END_OF_TEXT], dtype="<u4")
                    head = (len(ids) - 1) % capacity + 1
                    cuts = [0, *range(head, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        for name, value in zip(("doc_id", "piece", "start", "length", "ids"), (doc, k, a, b - a, ids[a:b].tobytes()), strict=True):
                            rows[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows["doc_id"], batch.schema.field("doc_id").type),
                        pa.array(rows["piece"], pa.int32()),
                        pa.array(rows["start"], pa.int64()),
                        pa.array(rows["length"], pa.int64()),
                        pa.array(rows["ids"], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, piece int, start long, length long, ids binary"
    )


# ---------------------------------------------------------------- the plan

Composition = tuple[int, tuple[int, ...]]
"""How many sequences there are of one composition, and its lengths in order."""


def rounded_sizes(large: dict[int, int], groups: int = LARGE_SIZES) -> dict[int, int]:
    """Map each large length to the longest of its group of equal number."""
    share = max(1, -(-sum(large.values()) // groups))
    sizes, taken, longest = {}, 0, 0
    for length in sorted(large, reverse=True):
        if taken == 0:
            longest = length
        sizes[length] = longest
        taken += large[length]
        if taken >= share:
            taken = 0
    return sizes


def _fullest(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """Sizes, longest first, whose sum comes closest to the room."""
    chosen_by = np.full(room + 1, -1, dtype=np.int64)
    chosen_by[0] = 0
    for size in sizes:
        if size > room:
            continue
        for _ in range(min(left[size], room // size)):
            reachable = (chosen_by[: room + 1 - size] >= 0) & (chosen_by[size:] < 0)
            if not reachable.any():
                break
            chosen_by[size:][reachable] = size
        if chosen_by[room] >= 0:
            break
    at = int(np.flatnonzero(chosen_by >= 0)[-1])
    picked = []
    while at:
        picked.append(int(chosen_by[at]))
        at -= picked[-1]
    return picked


def compose(sizes: dict[int, int], capacity: int) -> list[Composition]:
    """Fill sequences with the given numbers of sizes.

    Each composition starts with the longest size left, is completed as fully
    as the others allow, and is used as often as their numbers allow.
    """
    left = {s: n for s, n in sorted(sizes.items(), reverse=True) if n}
    plan = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        picked = [longest, *_fullest(capacity - longest, list(left), left)]
        left[longest] += 1
        uses = {s: picked.count(s) for s in picked}
        while any(left[s] < n for s, n in uses.items()):
            picked.pop(max(range(len(picked)), key=lambda i: uses[picked[i]] - left[picked[i]]))
            uses = {s: picked.count(s) for s in picked}
        times = min(left[s] // n for s, n in uses.items())
        for s, n in uses.items():
            left[s] -= n * times
            if not left[s]:
                del left[s]
        plan.append((times, tuple(picked)))
    return plan


def substitute(plan: list[Composition], large: dict[int, int], sizes: dict[int, int]) -> list[Composition]:
    """Put actual lengths, longest first, in the places of their rounded sizes."""
    queues = defaultdict(list)
    for length in sorted(large):
        queues[sizes[length]].append([length, large[length]])
    actual = []
    for times, picked in plan:
        while times:
            counts = {s: picked.count(s) for s in picked}
            run = min([times, *(max(1, queues[s][-1][1] // n) for s, n in counts.items())])
            lengths = []
            for size in picked:
                queue = queues[size]
                lengths.append(queue[-1][0])
                queue[-1][1] -= run
                if not queue[-1][1]:
                    queue.pop()
            actual.append((run, tuple(lengths)))
            times -= run
    return actual


def best_fit(plan: list[Composition], small: dict[int, int], capacity: int) -> list[Composition]:
    """Add small lengths, longest first, each where it leaves the least room."""
    by_room = defaultdict(list)
    for times, lengths in plan:
        by_room[capacity - sum(lengths)].append((times, lengths))
    for length in sorted(small, reverse=True):
        n = small[length]
        while n:
            room = min((r for r, open_ in by_room.items() if r >= length and open_), default=None)
            if room is None:
                fits = min(n, capacity // length)
                by_room[capacity].append((n // fits, ()))
                continue
            times, lengths = by_room[room].pop()
            fits = min(n, room // length)
            filled = min(times, n // fits)
            if filled < times:
                by_room[room].append((times - filled, lengths))
            by_room[room - fits * length].append((filled, lengths + (length,) * fits))
            n -= filled * fits
    return [c for open_ in by_room.values() for c in open_ if c[1]]


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Composition]:
    """Compositions that place every piece of a length histogram exactly once."""
    large = {k: n for k, n in histogram.items() if k > capacity * SMALL_SHARE}
    small = {k: n for k, n in histogram.items() if k <= capacity * SMALL_SHARE}
    sizes = rounded_sizes(large)
    counts = defaultdict(int)
    for length, n in large.items():
        counts[sizes[length]] += n
    return best_fit(substitute(compose(counts, capacity), large, sizes), small, capacity)


class Places:
    """Where the pieces of each length go, by their rank among them."""

    def __init__(self, plan: list[Composition]):
        runs = defaultdict(list)
        first = 0
        for times, lengths in plan:
            offset = 0
            for length in lengths:
                runs[length].append((times, first, offset))
                offset += length
            first += times
        self._runs = {}
        for length, found in runs.items():
            times, firsts, offsets = np.array(found, dtype=np.int64).T
            self._runs[length] = (np.concatenate([[0], np.cumsum(times)]), firsts, offsets)

    def find(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence numbers and offsets of the pieces of one length."""
        cuts, firsts, offsets = self._runs[length]
        run = np.searchsorted(cuts, ranks, "right") - 1
        return firsts[run] + ranks - cuts[run], offsets[run]


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, among the pieces of the same length.

    Pieces are ranked within parts by a hash of their id, and the sizes of the
    parts before are added.
    """
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy("length", "part").agg(F.count("*").alias("n"))
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = parted.withColumn("within", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length``.

    The driver gets the number of pieces of each length, at most ``capacity``
    rows, and returns a plan whose size depends on those lengths alone.
    """
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = Places(plan_packing(histogram, capacity))
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequences, offsets = np.zeros((2, len(lengths)), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    sequences[rows], offsets[rows] = places.find(int(lengths[rows[0]]), ranks[rows])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequences), pa.array(offsets)],
                names=[*columns, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked(pieces).select(*columns, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, keep_ids: bool = True, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents; one row for each piece of a document.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) and,
    with ``keep_ids``, the token ids.  Sequences have no gaps.  Other columns
    are ignored, repeated rows are packed each, and an empty table gives an
    empty result.
    """
    pieces = document_pieces(documents, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return place_pieces(stored(pieces.select(*columns), "packing"), capacity)


def pack_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the documents of a folder of tables, with the tokenizer that the
    folder named by TOKENIZER_DIR holds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer, keep_ids=False)
