"""Near-duplicate texts by order-preserving MinHash and banded alignment.

A text is taken as its runs of five words, each labelled with how often it
stood before.  A sketch samples the three runs with the smallest hashes and
keeps them in text order, so it agrees for two texts only if they share these
runs in the same order.  Texts that share any of twenty sketches are compared
by aligning their runs within a band.  Two texts are near duplicates if the
words of the aligned runs are at least 80 % of all words that either has.  A
changed word costs five runs but only one word, so copies with a few changed
words all over are found, and texts that only share a passage are not.

Groups can be huge, so not every pair is compared.  In each bucket of equal
sketches, all texts are first compared with one of them, the hub.  Texts that
this leaves in different classes are then compared with each other, except
where their distances to the hub already rule a match out.  These comparisons
are dealt into blocks of bounded size, and only matches leave a block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.llm.components import connected_components
from dormancy.llm.text_arrays import mix, occurrence, text_blocks
from dormancy.sources.workspace import stored

RUN_WORDS = 5
MIN_SIMILARITY = 0.8
#: Share of all runs that near duplicates have in common at least: about a word
#: in ten may have changed.  It rules most pairs out before they are aligned.
MIN_SHARED_RUNS = 0.4
SKETCHES = 20
SAMPLED = 3
#: Texts of one bucket that a task compares with as many others at once.
BLOCK_TEXTS = 256
#: Size of the table of bits by which dropped texts are told from others.
FINGERPRINT_BITS = 1 << 23

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
_U = np.uint64


def labelled_runs(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of all five-word runs of some texts, in order, each run made
    unique within its text by the number of equal ones before it.

    ``words`` are 16-bit word hashes; text i has ``counts[i]`` runs, the first
    at word ``starts[i]``.
    """
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    words = words.astype(np.uint64)
    runs = mix(words[at] | words[at + 1] << _U(16) | words[at + 2] << _U(32) | words[at + 3] << _U(48))
    runs = mix(runs + words[at + 4])
    text = np.repeat(np.arange(1, len(counts) + 1, dtype=np.uint64), counts)
    return mix(runs + occurrence(runs + mix(text)).astype(np.uint64))


def runs_of(words: bytes) -> np.ndarray:
    """Labelled runs of one text, from its stored word hashes."""
    hashes = np.frombuffer(words, dtype=np.uint16)
    return labelled_runs(hashes, np.zeros(1, np.int64), np.array([max(0, len(hashes) - RUN_WORDS + 1)]))


def order_sketches(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` sketches for each text of at least ``SAMPLED`` runs."""
    firsts = np.cumsum(counts) - counts
    out = np.empty((len(counts), SKETCHES), dtype=np.uint64)
    for i, seed in enumerate(_SEEDS):
        hashes = mix(runs ^ seed)
        places = np.empty((SAMPLED, len(counts)), dtype=np.int64)
        for k in range(SAMPLED):
            found = np.flatnonzero(hashes == np.repeat(np.minimum.reduceat(hashes, firsts), counts))
            places[k] = found[np.searchsorted(found, firsts)]
            hashes[places[k]] = np.iinfo(np.uint64).max
        places.sort(axis=0)
        sketch = np.zeros(len(counts), dtype=np.uint64)
        for k in range(SAMPLED):
            sketch = mix(sketch + runs[places[k]])
        out[:, i] = sketch
    return out


def aligned_runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most runs that both texts have in the same order, within a band.

    The band is as wide as shifts can be between near duplicates.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    words = len(a) + len(b) + 2 * (RUN_WORDS - 1)
    near = np.abs(in_a - in_b) <= (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) * words + 1
    order = np.argsort(in_a[near])
    in_a, in_b = in_a[near][order], in_b[near][order]
    if np.all(in_b[1:] > in_b[:-1]):
        return in_a, in_b
    # The longest rising sequence: for each length the smallest end, and what stands before it.
    ends: list[int] = []
    lasts: list[int] = []
    before = np.empty(len(in_b), dtype=np.int64)
    for i, x in enumerate(in_b.tolist()):
        at = bisect_left(ends, x)
        before[i] = lasts[at - 1] if at else -1
        ends[at : at + 1], lasts[at : at + 1] = [x], [i]
    chosen = [lasts[-1]]
    while before[chosen[-1]] >= 0:
        chosen.append(before[chosen[-1]])
    return in_a[chosen[::-1]], in_b[chosen[::-1]]


def words_in(places: np.ndarray) -> int:
    """How many words the runs at rising places cover."""
    return int(np.minimum(np.diff(places), RUN_WORDS).sum()) + RUN_WORDS


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    in_a, in_b = aligned_runs(a, b)
    if not len(in_a) or len(in_a) < MIN_SHARED_RUNS * (len(a) + len(b) - len(in_a)) - 1e-9:
        return False
    aligned = min(words_in(in_a), words_in(in_b))
    return aligned >= MIN_SIMILARITY * (len(a) + len(b) + 2 * (RUN_WORDS - 1) - aligned) - 1e-9


def text_keys(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, node) of every row.

    ``fingerprint`` hashes the text as it is.  ``node`` hashes its words and
    their order, not the white space, and is null for texts without any.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch["text"]):
                node, n_words = _nodes(block)[:2]
                rows = slice(first, first + block.n)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], batch["fingerprint"][rows], pa.array(node.view(np.int64), mask=n_words == 0)],
                    names=["doc_id", "fingerprint", "node"],
                )

    key = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("fingerprint"))
    return rows.mapInArrow(keys, f"doc_id {key}, fingerprint long, node long")


def _nodes(block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, firsts = block.words()
    words = block.hashes(starts, ends)
    n_words = np.diff(firsts)
    place = np.arange(len(words)) - np.repeat(firsts[:-1], n_words)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(mix(words + place.astype(np.uint64) * _U(0x9E3779B97F4A7C15)), out=sums[1:])
    return mix(sums[firsts[1:]] - sums[firsts[:-1]] + n_words.astype(np.uint64)), n_words, words, firsts


def sketched_texts(documents: DataFrame) -> DataFrame:
    """One row for each distinct text that has enough words to be sketched:
    (node, n, words, sketches), with n runs."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch["text"]):
                node, n_words, words, firsts = _nodes(block)
                counts = n_words - RUN_WORDS + 1
                chosen = np.flatnonzero(counts >= SAMPLED)
                chosen = chosen[np.sort(np.unique(node[chosen], return_index=True)[1])]
                if not len(chosen):
                    continue
                short = (words >> _U(48)).astype(np.uint16)
                runs = labelled_runs(short, firsts[chosen], counts[chosen])
                sketches = order_sketches(runs, counts[chosen]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(node[chosen].view(np.int64)),
                        pa.array(counts[chosen].astype(np.int32)),
                        pa.array([short[firsts[i] : firsts[i + 1]].tobytes() for i in chosen], pa.binary()),
                        pa.ListArray.from_arrays(
                            np.arange(len(chosen) + 1, dtype=np.int32) * SKETCHES, pa.array(sketches.ravel())
                        ),
                    ],
                    names=["node", "n", "words", "sketches"],
                )

    rows = documents.select("text").mapInArrow(sketch, "node long, n int, words binary, sketches array<long>")
    return rows.groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "words", "sketches")))


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(band, sketch, node, n, hub) of all sketches that several texts share."""
    buckets = texts.select("node", "n", F.posexplode("sketches").alias("band", "sketch"))
    hubs = (
        buckets.groupBy("band", "sketch")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub <> last")
        .drop("last")
    )
    return buckets.join(hubs, ["band", "sketch"])


def compare_with_hubs(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, hub, gap, linked): ``gap`` is the number of runs that only one has."""
    pairs = shared.where("node <> hub").select("node", "hub").distinct()
    words = texts.select("node", "words")
    hub_words = words.select(F.col("node").alias("hub"), F.col("words").alias("hub_words"))
    sides = pairs.join(words, "node").join(hub_words, "hub").select("node", "hub", "words", "hub_words")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_runs = None, None
        for batch in batches:
            gaps, linked = [], []
            for words_, hub_words_ in zip(batch["words"], batch["hub_words"], strict=True):
                runs = runs_of(words_.as_py())
                if (latest := hub_words_.as_py()) != hub:
                    hub, hub_runs = latest, runs_of(latest)
                common = len(np.intersect1d(runs, hub_runs, assume_unique=True))
                gaps.append(len(runs) + len(hub_runs) - 2 * common)
                linked.append(similar(runs, hub_runs))
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["hub"], pa.array(gaps, pa.int32()), pa.array(linked, pa.bool_())],
                names=["node", "hub", "gap", "linked"],
            )

    return sides.mapInArrow(compare, "node long, hub long, gap int, linked boolean")


def compare_across_classes(shared: DataFrame, compared: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between texts of a bucket that are still in different classes.

    The runs that only one of two texts has are a distance.  It is at least
    the difference of both texts' distances to the hub, which rules out most
    pairs.  A pair is compared in the first bucket that it shares.
    """
    members = (
        shared.join(compared.select("node", "hub", "gap"), ["node", "hub"], "left")
        .join(classes, "node", "left")
        .select("band", "sketch", "node", "n", F.coalesce("gap", F.lit(0)).alias("gap"), F.coalesce("root", "node").alias("root"))
    )
    unsettled = (
        members.groupBy("band", "sketch")
        .agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"))
        .where("least <> most")
        .select("band", "sketch", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(unsettled, ["band", "sketch"])
        .join(texts.select("node", "words", "sketches"), "node")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("band", "sketch", "low", "high", "own", "node", "n", "gap", "root", "words", "sketches")
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        band, low, high = (rows[c][0].as_py() for c in ("band", "low", "high"))
        own, node, n, gap, root = (rows[c].to_numpy() for c in ("own", "node", "n", "gap", "root"))
        sketches = np.array(rows["sketches"].to_pylist(), dtype=np.int64)
        runs = [runs_of(x) for x in rows["words"].to_pylist()]
        a, b = [], []
        for i in np.flatnonzero(own == low):
            after = node > node[i] if low == high else own == high
            shorter, longer = np.minimum(n, n[i]) + RUN_WORDS - 1, np.maximum(n, n[i]) + RUN_WORDS - 1
            open_ = after & (root != root[i]) & (shorter >= MIN_SIMILARITY * longer - 1e-9)
            allowed = (1 - MIN_SHARED_RUNS) / (1 + MIN_SHARED_RUNS) * (n + n[i])
            open_ &= np.abs(gap - gap[i]) <= allowed + 1e-6
            open_ &= ~(sketches[:, :band] == sketches[i, :band]).any(axis=1)
            others = np.flatnonzero(open_)
            if not len(others):
                continue
            ranked = np.sort(runs[i])
            joined = np.concatenate([runs[j] for j in others])
            held = ranked[np.minimum(np.searchsorted(ranked, joined), len(ranked) - 1)] == joined
            common = np.add.reduceat(held.astype(np.int64), np.cumsum(n[others]) - n[others])
            for j in others[common >= MIN_SHARED_RUNS * (n[others] + n[i] - common) - 1e-9]:
                if similar(runs[i], runs[j]):
                    a.append(node[i])
                    b.append(node[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("band", "sketch", "low", "high").applyInArrow(compare, "a long, b long")


def rooted_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, root) of every row: near duplicates share a root.

    The root is null for texts without words.
    """
    keys = stored(text_keys(documents), "text_keys")
    texts = stored(sketched_texts(documents), "sketched_texts")
    shared = stored(shared_buckets(texts), "shared_buckets")
    compared = stored(compare_with_hubs(shared, texts), "hub_links")
    links = compared.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    classes = connected_components(links)
    more = compare_across_classes(shared, compared, classes, texts)
    joined = more.unionByName(classes.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = connected_components(joined)
    return keys.join(classes, "node", "left").select("doc_id", "fingerprint", F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every input row.

    Documents linked by near duplicates, directly or through others, share a
    class, named by its smallest doc_id.  Texts of fewer than seven words match
    only equal words.  A null text, or one without words, is alone in its class.
    Repeated rows share a class, other columns are ignored, and an empty table
    gives an empty result.
    """
    rooted = rooted_documents(documents)
    names = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(names, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def classify_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document of a folder of tables."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet"))


def split_by_fingerprint(documents: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose text may have a fingerprint of the table, and those that have none.

    The table is reduced to bits at hashed places, in a fixed number of rows that
    every machine gets.  So only the texts of the first part need to be shuffled
    to be joined with the table.
    """

    def place(fingerprint: Column) -> Column:
        return F.pmod(fingerprint, F.lit(FINGERPRINT_BITS))

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place(F.col("fingerprint")), F.lit(64)).cast("int"))
    bits = table.groupBy(F.floor(place(F.col("fingerprint")) / 64).alias("_group")).agg(F.bit_or(bit).alias("_bits"))
    at = place(F.xxhash64(documents["text"]))
    marked = documents.join(F.broadcast(bits), F.floor(at / 64) == F.col("_group"), "left")
    listed = F.coalesce(F.bit_get("_bits", F.pmod(at, F.lit(64)).cast("int")), F.lit(0)) == 1
    return tuple(marked.where(side).select(*(documents[c] for c in documents.columns)) for side in (listed, ~listed))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id.

    All columns are kept.  Rows are told apart by id and text, so an id that
    stands for several texts loses only the copies among them.  Of rows that
    repeat both, one stays.  Missing ids come last, and rows with neither an
    id nor words all stay.
    """
    rooted = stored(rooted_documents(documents), "rooted_documents")
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "fingerprint")
    first = rooted.where("root is not null").groupBy("root").agg(F.min(row).alias("first"))
    copies = rooted.join(first, "root").where(row != F.col("first")).select("doc_id", "fingerprint").distinct()
    repeated = (
        rooted.where("root is not null or doc_id is not null")
        .groupBy("doc_id", "fingerprint")
        .count()
        .where("count > 1")
        .select("doc_id", "fingerprint")
    )

    def listed(rows: DataFrame, table: DataFrame):
        same_text = F.xxhash64(rows["text"]) == table["fingerprint"]
        return rows["doc_id"].eqNullSafe(table["doc_id"]) & same_text

    copies, repeated = stored(copies, "dropped_copies"), stored(repeated, "repeated_rows")
    likely, others = split_by_fingerprint(documents, copies)
    kept = others.unionByName(likely.join(copies, listed(likely, copies), "left_anti"))
    if not repeated.isEmpty():
        once = kept.join(repeated, listed(kept, repeated), "left_anti")
        several = kept.join(repeated, listed(kept, repeated), "left_semi")
        kept = once.unionByName(several.dropDuplicates(["doc_id", "text"]))
    return kept
