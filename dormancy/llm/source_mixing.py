"""Mix sources to target weights by repeating and drawing documents.

Words are totalled per source and compared with the words each source should
give.  The ratio is the source's repetition rate: every document is taken as
often as the whole part of the rate says, and once more when a hash of its id
falls below a cut-off that stands for the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored

#: Weights given to the sources in turn, in the order of their names.
WEIGHTS = (1, 2, 3)
#: A source gives at most this many times its own words.
MAX_REPEATS = 3
#: Parts of the hash range whose words are totalled to set a cut-off.
DRAW_BINS = 256
#: What the mix adds to the columns of the documents.
ADDED_COLUMNS = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources share all words by weight.  One that would exceed its limit stays
    at it, and the others share the excess by weight, again and again: all end
    at the smaller of their limit and their weight times one common level.
    The windows hold one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", F.lit(max_repeats) * F.col("source_size")
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum(
        "weight"
    ).over(onward)
    leveled = weighted.withColumn("level", level)
    below = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))
    return leveled.withColumn("common", F.max(below).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce("common", F.lit(0.0))).alias("target"),
    )


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends only on the seed and the document's id, or its text if it has none."""
    hashed = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    return F.pmod(hashed, F.lit(1 << 32)) / F.lit(float(1 << 32))


def repetition_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and draw cut-off of each source, beside its target.

    The cut-off is the rate's fraction, moved to where the documents drawn
    hold that fraction of the source's words, so that a few long documents
    don't push a source off its target.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = targets.withColumn("whole", F.floor(rate + 1e-12)).withColumn(
        "wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    bins = (
        sizes.where("size > 0")
        .groupBy("source", F.floor(F.col("draw") * DRAW_BINS).alias("bin"))
        .agg(F.sum("size").alias("held"))
        .withColumn("reached", F.sum("held").over(Window.partitionBy("source").orderBy("bin")))
    )
    nearer_after = 2 * (F.col("reached") - F.col("wanted")) <= F.col("held")
    cut = (F.col("bin") + nearer_after.cast("int")) / DRAW_BINS
    cuts = (
        bins.withColumnRenamed("source", "bin_source")
        .join(rated, F.col("bin_source").eqNullSafe(F.col("source")))
        .where("wanted > 0 and reached >= wanted")
        .groupBy("source")
        .agg(F.min_by(cut, "bin").alias("cutoff"))
        .withColumnRenamed("source", "cut_source")
    )
    return rated.join(cuts, F.col("cut_source").eqNullSafe(F.col("source")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("cutoff", F.lit(0.0)).alias("cutoff")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """All documents with how often the mix takes each: columns of the input,
    then ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    A null source is a source of its own, after all others.  Null and empty
    texts have no words.  Rows that repeat an id are drawn alike, and rows without
    one by their text.  Input columns with the names of added ones are replaced.
    An empty table gives an empty result.
    """
    sizes = documents.select(_draw(seed).alias("draw"), "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sizes, "mix_sizes")
    rates = stored(repetition_rates(sizes, source_targets(sizes, weights, max_repeats)), "mix_rates")
    rates = rates.select(F.col("source").alias("rate_source"), F.struct("*").alias("rate"))
    kept = [c for c in documents.columns if c not in ADDED_COLUMNS]
    drawn = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("document"), _draw(seed).alias("draw"), word_count(F.col("text")).alias("size")
    )
    copies = F.col("rate.whole") + F.coalesce((F.col("draw") < F.col("rate.cutoff")).cast("int"), F.lit(0))
    added = [F.col("size"), F.col("rate.source_size"), F.col("rate.target"), copies.cast("int")]
    return drawn.join(rates, F.col("document.source").eqNullSafe(F.col("rate_source")), "left").select(
        *(F.col(f"document.`{c}`").alias(c) for c in kept),
        *(column.alias(name) for column, name in zip(added, ADDED_COLUMNS, strict=True)),
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy the mix takes, with the input's columns only."""
    columns = [F.col(f"`{c}`") for c in mixed.columns if c not in ADDED_COLUMNS]
    copies = F.explode(F.expr("array_repeat(0, mix_copies)")).alias("mix_copies")
    return mixed.select(*columns, copies).select(*columns)


def mix_document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document of a folder of tables gives to the mix."""
    mixed = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )
