"""Exact search for the vectors with the highest inner products.

The vectors are dealt into shards.  Each shard is arranged as a ball tree:
every node keeps the centre and radius of its vectors, which bound the inner
products inside it.  A query visits the nodes in the order of their bounds and
skips those that can't reach its current k-th score.  That score starts from a
search of a small sample, which all shards share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored

#: Vector components are scaled by this and rounded down before the search.
SCALE = 256
NEIGHBOURS = 5
#: About so many vectors make a shard, and so many queries are searched together.
SHARD_ROWS, QUERY_ROWS = 8192, 8192
LEAF_ROWS = 128
#: Vectors searched first to give every query a score to beat.
SAMPLE_ROWS = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    rows = len(column)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) if rows else np.zeros((0, 0))


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, size, vector) with whole-numbered components as doubles.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        vectors.select("vec_id", x.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(~broken)
        .select(
            "vec_id",
            F.size("embedding").alias("size"),
            F.transform("embedding", lambda v: F.rint(F.floor(v * scale).cast("double"))).alias("vector"),
        )
    )


@dataclass
class Best:
    """The k highest scores found so far for each query, ties to smaller ids."""

    scores: np.ndarray
    ids: np.ndarray
    least: np.ndarray
    """Scores below this can't be among the best; it never falls."""

    @staticmethod
    def start(n: int, k: int, least: np.ndarray) -> Best:
        return Best(np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max), least.copy())

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        hopeful = scores.max(axis=1) >= self.least[rows]
        rows, scores = rows[hopeful], scores[hopeful]
        if len(rows):
            k = self.scores.shape[1]
            scores = np.concatenate([self.scores[rows], scores], axis=1)
            all_ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
            order = np.lexsort((all_ids, -scores), axis=-1)[:, :k]
            self.scores[rows] = np.take_along_axis(scores, order, axis=1)
            self.ids[rows] = np.take_along_axis(all_ids, order, axis=1)
            self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])


class BallTree:
    """Vectors split in halves along their widest direction, down to leaves."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.center = vectors.mean(axis=0)
        self.radius = float(np.sqrt(((vectors - self.center) ** 2).sum(axis=1).max()))
        self.halves: list[BallTree] = []
        self.vectors, self.ids = vectors, ids
        if len(vectors) > LEAF_ROWS and self.radius > 0:
            widest = np.argmax(vectors.var(axis=0))
            middle = len(vectors) // 2
            order = np.argpartition(vectors[:, widest], middle)
            self.halves = [BallTree(vectors[o], ids[o]) for o in (order[:middle], order[middle:])]
            self.vectors = self.ids = vectors[:0]

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector here scores higher; a little is added for rounding."""
        bound = queries @ self.center + norms * self.radius
        return bound + 1e-9 * np.abs(bound) + 1e-3

    def search(self, queries: np.ndarray, query_ids: np.ndarray, norms: np.ndarray, rows: np.ndarray, best: Best) -> None:
        """Offer the queries of the given rows what this node holds."""
        if not len(rows):
            return
        if not self.halves:
            for k in range(0, len(self.ids), 4 * LEAF_ROWS):
                ids = self.ids[k : k + 4 * LEAF_ROWS]
                scores = queries[rows] @ self.vectors[k : k + 4 * LEAF_ROWS].T
                scores[query_ids[rows][:, None] == ids] = -np.inf
                best.offer(rows, scores, ids)
            return
        bounds = np.stack([half.bounds(queries[rows], norms[rows]) for half in self.halves])
        first = np.argmax(bounds, axis=0)
        for choice in (0, 1):
            chosen = first == choice
            for half in (choice, 1 - choice):
                open_ = chosen & (bounds[half] >= best.least[rows])
                self.halves[half].search(queries, query_ids, norms, rows[open_], best)


def _search(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Best:
    best = Best.start(len(queries), k, least)
    norms = np.sqrt((queries**2).sum(axis=1))
    BallTree(vectors, ids).search(queries, query_ids, norms, np.arange(len(queries)), best)
    return best


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's k highest scores: (query_id, rank, vec_id, score).

    Both tables are as ``scaled_vectors`` gives them.  A query is never its own
    neighbour; ties go to the smaller id, and with fewer than k candidates all
    are returned.  Only vectors of equal size are compared.  Scores are exact
    as long as they stay below 2**53.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    samples = {
        size: (np.stack(group["vector"].to_numpy()), group["vec_id"].to_numpy())
        for size, group in sample.groupby("size")
        if size
    }

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = batch["size"].to_numpy(), batch["vec_id"].to_numpy()
            least = np.full(len(sizes), -np.inf)
            for size in set(sizes) & set(samples):
                rows = np.flatnonzero(sizes == size)
                found = _search(_matrix(batch["vector"].take(pa.array(rows))), ids[rows], least[rows], *samples[size], k)
                least[rows] = found.scores[:, -1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=[*batch.schema.names, "least"])

    fields = "vec_id long, size int, vector array<double>"
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    started = queries.mapInArrow(first_scores, f"{fields}, least double")
    asked = started.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))
    )
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    )

    def search_shard(asking: pa.Table, shard: pa.Table) -> pa.Table:
        found_ids, ids, scores = np.zeros((2, 0), np.int64), np.zeros(0, np.int64), np.zeros(0)
        if asking.num_rows and shard.num_rows:
            query_ids = asking["vec_id"].to_numpy()
            best = _search(
                _matrix(asking["vector"].combine_chunks()), query_ids, asking["least"].to_numpy(),
                _matrix(shard["vector"].combine_chunks()), shard["vec_id"].to_numpy(), k,
            )
            real = np.isfinite(best.scores)
            found_ids = np.broadcast_to(query_ids[:, None], real.shape)[real]
            ids, scores = best.ids[real], best.scores[real]
        else:
            found_ids = found_ids[0]
        return pa.table({"query_id": found_ids, "vec_id": ids, "score": scores.astype(np.int64)})

    keys = ["size", "shard", "block"]
    found = asked.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInArrow(search_shard, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_every_fiftieth(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbours of every vector whose id is divisible by 50, among all others."""
    vectors = stored(scaled_vectors(spark.read.parquet(f"{tables}/embeddings.parquet")), "vectors")
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
