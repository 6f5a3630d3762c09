"""Drop the lines that a site repeats on many of its pages.

Pages are grouped by site.  A line's share is the number of the site's
different pages that hold it, divided by all of them; lines above a
boilerplate share are removed from every page of that site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored

#: Lines on more than this share of a site's pages are boilerplate.
MAX_SHARE = 0.01
#: The same for lines of at least ``LONG_LINE`` characters, which hardly recur by chance.
MAX_LONG_SHARE, LONG_LINE = 0.005, 20
#: A page with less than this share of lines and of characters to itself is a near copy.
MIN_OWN = 0.2


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _page_lines(text: Column) -> Column:
    """Hash and size of each different line, without surrounding spaces and blank lines."""
    trimmed = F.filter(F.transform(_lines(text), lambda x: F.trim(x)), lambda x: x != "")
    return F.array_distinct(F.transform(trimmed, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size"))))


def _site_pages(documents: DataFrame, site: str) -> DataFrame:
    """(site, page, lines) of each different page, with the hash and size of its lines.

    Pages with the same lines are copies and give one row, so a page isn't
    taken for boilerplate because it was copied.
    """
    pages = documents.select(F.col(site).alias("site"), _page_lines(F.col("text")).alias("lines"))
    return pages.groupBy("site", F.xxhash64("lines").alias("page")).agg(F.first("lines").alias("lines"))


def _frequent_lines(pages: DataFrame, totals: DataFrame, max_share: float, max_long_share: float) -> DataFrame:
    """(site, boilerplate, kept_once): lines on two pages or more and on more than their share of ``totals``.

    Two pages hardly make a line boilerplate, though they can be a small site's
    share.  ``kept_once`` names the one of them on which such a line stays.
    """
    once = F.when(F.col("n") == 2, F.struct("page", F.col("line.line").alias("line")))
    share = F.when(F.col("line.size") < LONG_LINE, max_share).otherwise(max_long_share)
    return (
        pages.select("site", "page", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count("*").alias("n"), F.min("page").alias("page"))
        .where(F.col("n") >= 2)
        .join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .where(F.col("n") > share * F.col("pages"))
        .groupBy("site")
        .agg(F.array_sort(F.collect_list("line.line")).alias("boilerplate"), F.collect_list(once).alias("kept_once"))
    )


def boilerplate_lines(
    documents: DataFrame, site: str = "source", max_share: float = MAX_SHARE, max_long_share: float = MAX_LONG_SHARE
) -> DataFrame:
    """Hashes of each site's boilerplate: (site, boilerplate, kept_once).

    Near copies of a page share most of their lines, which are no boilerplate
    for that.  So lines are counted twice: pages that have hardly a line
    besides the frequent ones do not count the second time.  A site has at most
    (lines of its average page / ``max_long_share``) boilerplate lines.
    """
    pages = stored(_site_pages(documents, site), "site_pages")
    totals = pages.groupBy(F.col("site").alias("total_site")).agg(F.count("*").alias("pages"))
    frequent = stored(_frequent_lines(pages, totals, max_share, max_long_share), "frequent_lines")
    frequent = frequent.select(F.col("site").alias("found_site"), "boilerplate")

    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + x["size"])

    shared = F.array_intersect(F.col("lines.line"), F.col("boilerplate"))
    sides = (
        pages.join(frequent, F.col("site").eqNullSafe(F.col("found_site")))
        .select("site", "page", "lines", shared.alias("shared"))
        .where(F.size("shared") > 0)
        .withColumn("common", F.filter("lines", lambda x: F.array_contains("shared", x["line"])))
    )
    own_lines = F.size("lines") - F.size("common") >= MIN_OWN * F.size("lines")
    own_text = size(F.col("lines")) - size(F.col("common")) >= MIN_OWN * size(F.col("lines"))
    evidence = sides.where(own_lines | own_text).select("site", "page", F.col("common").alias("lines"))
    return _frequent_lines(evidence, totals, max_share, max_long_share)


def drop_boilerplate_lines(
    documents: DataFrame,
    site: str = "source",
    max_share: float = MAX_SHARE,
    max_long_share: float = MAX_LONG_SHARE,
    count_column: str | None = "dropped_lines",
) -> DataFrame:
    """The documents without boilerplate lines, and how many each lost in ``count_column``.

    Lines are compared without surrounding spaces; blank lines stay.  Rows,
    their order of lines and all other columns are kept; an input column named
    like ``count_column`` is replaced, and None adds no count.  A null site is a site of its own, a null text
    stays null, and a text that is all boilerplate stays as it is, so no page is
    lost whole.  A line on just two pages of a site stays on one of them.  An
    empty table gives an empty result.
    """
    found = stored(boilerplate_lines(documents, site, max_share, max_long_share), "site_lines")
    found = found.select(F.col("site").alias("boilerplate_site"), "boilerplate", "kept_once")
    joined = documents.select(F.struct("*").alias("page")).join(
        found, F.col(f"page.`{site}`").eqNullSafe(F.col("boilerplate_site")), "left"
    )
    lines = _lines(F.col("page.text"))
    held = F.array_intersect(F.transform(lines, lambda x: F.xxhash64(F.trim(x))), "boilerplate")
    page = F.when(F.size("kept_once") > 0, F.xxhash64(_page_lines(F.col("page.text"))))
    joined = joined.withColumn("page_hash", page)
    here = F.transform(F.filter("kept_once", lambda x: x["page"] == F.col("page_hash")), lambda x: x["line"])
    held = F.when(F.col("page_hash").isNull(), held).otherwise(F.array_except(held, here))
    kept = F.filter(lines, lambda x: ~F.array_contains("held", F.xxhash64(F.trim(x))) | (F.trim(x) == ""))
    cleaned = joined.select("page", held.alias("held")).select("page", F.when(F.size("held") > 0, kept).alias("kept"))
    cleaned = cleaned.withColumn("kept", F.when(F.exists("kept", lambda x: F.trim(x) != ""), F.col("kept")))
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("page.text"))
    dropped = F.when(F.col("kept").isNotNull(), F.size(lines) - F.size("kept")).otherwise(0)
    columns = [text.alias(c) if c == "text" else F.col(f"page.`{c}`").alias(c) for c in documents.columns if c != count_column]
    return cleaned.select(*columns, *([dropped.alias(count_column)] if count_column else []))


def drop_site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Clean every document of a folder of tables; its source is its site."""
    cleaned = drop_boilerplate_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc_id", "text", "dropped_lines")
