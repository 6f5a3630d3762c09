"""Find credentials in texts and tell live ones from copied examples.

Candidates are found by pattern.  Over the whole corpus, each candidate value
is counted by the distinct repositories and owners that hold it: a value that
many owners share is an example or a default, one that few have looks live.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored


@dataclass(frozen=True)
class Pattern:
    """``lead`` matches what stands before the secret value, which must have
    ``least`` characters, counted with the lead if ``whole``."""

    kind: str
    regex: str
    lead: str
    least: int


_KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kinds whose spans are always reported, in the order of their names in ties.
BASE = (
    Pattern("assign", _KEYWORD + r"[A-Za-z0-9+/_.=-]+", "^" + _KEYWORD, 8),
    Pattern("access", r"AKIA[A-Z0-9]+", "", 16),
    Pattern("hex", r"[0-9a-f]{32,}", "", 32),
)
#: Kinds whose spans are reported unless many owners share the value.
OWNED = (
    Pattern("forge", r"gh[pousr]_[A-Za-z0-9]+", "", 36),
    Pattern("chat", r"xox[abprs]-[A-Za-z0-9-]+", "", 20),
    Pattern("payment", r"[rs]k_live_[A-Za-z0-9]+", "", 24),
    Pattern("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", "", 40),
)
#: A value that more owners than this hold is a copied example.
MAX_OWNERS = 10

_STRIDE = 128
_SPAN = "array<struct<start:bigint,rank:int,kind:string,end:bigint,value:string>>"


def _running_starts(lengths: Column) -> Column:
    """For each entry, the sum of those before it.

    Sums are taken over strides and then within one, so an array of n entries
    takes far fewer than n * n steps.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    strides = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _STRIDE).cast("int")),
        lambda k: total(F.slice(lengths, k * _STRIDE + 1, F.lit(_STRIDE))),
    )
    before = F.aggregate(
        strides,
        F.array(F.lit(0).cast("long")),
        lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)),
    )
    return F.transform(
        lengths,
        lambda _, i: F.get(before, F.floor(i / _STRIDE).cast("int"))
        + total(F.slice(lengths, F.floor(i / _STRIDE).cast("int") * _STRIDE + 1, F.pmod(i, F.lit(_STRIDE)))),
    )


def _with_spans(table: DataFrame, pattern: Pattern, rank: int) -> DataFrame:
    """Add the pattern's spans in ``text`` as a column named for its kind.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the positions, in characters.
    """
    found = F.regexp_extract_all("text", F.lit(pattern.regex), F.lit(0))
    present = F.col("text").rlike(pattern.regex)
    steps = (
        table.withColumn("_matches", F.when(present, found))
        .withColumn("_gaps", F.when(F.col("_matches").isNotNull(), F.split("text", pattern.regex, -1)))
        .withColumn(
            "_steps",
            F.when(
                F.col("_matches").isNotNull(),
                F.transform("_matches", lambda m, i: (F.length(F.get("_gaps", i)) + F.length(m)).cast("long")),
            ),
        )
        .withColumn("_before", F.when(F.col("_steps").isNotNull(), _running_starts(F.col("_steps"))))
    )

    def span(match: Column, i: Column) -> Column:
        start = F.get("_before", i) + F.length(F.get("_gaps", i))
        value = F.regexp_replace(match, pattern.lead, "") if pattern.lead else match
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            F.lit(pattern.kind).alias("kind"),
            (start + F.length(match)).alias("end"),
            value.alias("value"),
        )

    spans = F.filter(F.transform("_matches", span), lambda s: F.length(s["value"]) >= pattern.least)
    return steps.withColumn(pattern.kind, F.coalesce(spans, F.array().cast(_SPAN))).drop(
        "_matches", "_gaps", "_steps", "_before"
    )


def candidate_spans(documents: DataFrame, repository: str = "source") -> DataFrame:
    """Spans of every document by pattern, with hashed values: (doc_id,
    repository, owner, content, spans), spans in order of start and kind.
    ``content`` is a hash of the text.

    The owner is the part of the repository's name before its first slash.
    """
    table = documents.select("doc_id", F.col(repository).cast("string").alias("repository"), "text")
    table = table.withColumn("content", F.xxhash64("text"))
    patterns = BASE + OWNED
    table = reduce(lambda t, p: _with_spans(t, p[1], p[0]), enumerate(patterns), table)
    spans = F.transform(
        F.array_sort(F.concat(*(F.col(p.kind) for p in patterns))),
        lambda s: s.withField("value", F.sha2(s["value"], 256)),
    )
    owner = F.substring_index("repository", "/", 1).alias("owner")
    return table.select("doc_id", "repository", owner, "content", spans.alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """(value, repositories, owners): how many distinct ones hold each value.

    Equal rows meet before values are counted, so a value on a third of all
    documents puts no such load on one task.
    """
    held = candidates.select(F.explode("spans.value").alias("value"), "repository", "owner").distinct()
    # A null repository or owner is one of its own.
    repositories = held.groupBy("value").agg(F.count("*").alias("repositories"))
    owners = held.select("value", "owner").distinct().groupBy("value").agg(F.count("*").alias("owners"))
    return repositories.join(owners, "value")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, repository: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets of every document, one row per input row.

    ``spans`` lists all reported spans as kind:start:end in characters, end
    exclusive; ``span_owners`` and ``span_repositories`` say how many hold the
    value of each, and ``base_spans`` lists those of the kinds in ``BASE``.  ``n_copied`` counts
    spans whose value more than ``max_owners`` hold, ``n_live`` the others.  A null
    text counts as empty, a null repository as one of its own; other columns
    are ignored and repeated rows are reported alike.
    """
    candidates = stored(candidate_spans(documents, repository), "secret_spans")
    shared = ownership(candidates).where("repositories > 1")
    # Equal texts hold equal values, so counts are put together once for each text.
    counts = (
        candidates.where(F.size("spans") > 0)
        .select("content", F.explode("spans.value").alias("value"))
        .distinct()
        .join(shared, "value")
        .groupBy(F.col("content").alias("counted"))
        .agg(F.map_from_entries(F.collect_list(F.struct("value", F.struct("owners", "repositories")))).alias("counts"))
    )

    def with_counts(span: Column) -> Column:
        found = F.try_element_at("counts", span["value"])
        for name in ("owners", "repositories"):
            span = span.withField(name, F.coalesce(found[name], F.lit(1)))
        return span

    marked = candidates.join(counts, F.col("content") == F.col("counted"), "left").withColumn(
        "spans", F.transform("spans", with_counts)
    )

    def is_base(span: Column) -> Column:
        return span["rank"] < len(BASE)

    def is_copied(span: Column) -> Column:
        return span["owners"] > max_owners

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(name: str) -> Column:
        return F.array_join(F.transform(reported, lambda s: s[name].cast("string")), ",").alias(f"span_{name}")

    reported = F.filter("spans", lambda s: is_base(s) | ~is_copied(s))
    return marked.select(
        "doc_id",
        *(count_of(p.kind) for p in BASE),
        _joined(F.filter("spans", is_base)).alias("base_spans"),
        _joined(reported).alias("spans"),
        listed("owners"),
        listed("repositories"),
        F.size(F.filter("spans", lambda s: ~is_copied(s))).cast("long").alias("n_live"),
        F.size(F.filter("spans", is_copied)).cast("long").alias("n_copied"),
    )


def scan_for_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Scan every document of a folder of tables, with a digest of the base spans."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")
