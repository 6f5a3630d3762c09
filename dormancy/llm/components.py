"""Connected components of a table of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that isn't its component's smallest.

    ``links`` has columns a and b.  Every node points to its smallest
    neighbour.  In each round a node's other links move to that neighbour and
    pointers skip one step, so chains shrink by half and the rounds stay few.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    edges = stored(edges, "components")
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        others = (
            edges.join(parents, "node")
            .where("root <> parent")
            .select(F.greatest("root", "parent").alias("node"), F.least("root", "parent").alias("root"), F.lit(1).alias("moved"))
        )
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        skipped = parents.join(above, "parent", "left").select(
            "node",
            F.coalesce("grandparent", "parent").alias("root"),
            F.col("grandparent").isNotNull().cast("int").alias("moved"),
        )
        edges = skipped.unionByName(others).groupBy("node", "root").agg(F.max("moved").alias("moved"))
        edges = stored(edges, "components")
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select("node", "root")
