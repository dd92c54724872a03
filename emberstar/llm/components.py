"""Connected components of a graph that does not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstar.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``node`` and ``root`` (its smallest node).

    ``links`` has two columns of one comparable type; direction, repeats and self-links do
    not matter, and links with a null end are ignored. Two steps alternate until nothing
    changes: every node hands its larger neighbours to the smallest neighbour, then its
    smaller ones. Each step is a grouped minimum, written and then joined back, so a node with very
    many neighbours is pre-aggregated and Spark can split its part of the join. The number of rounds
    grows with the logarithm of the graph, not with the length of its paths. Each round is
    written to the shared checkpoint folder.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    before = _digest(edges)
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "links")
        now = _digest(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One step: link every (larger or smaller) neighbour of a node to its smallest one."""
    ends = edges
    if larger:
        ends = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = ends.groupBy("node").agg(F.min("root").alias("low"))
    smallest = stored(smallest.select("node", F.least("node", "low").alias("low")), "smallest-neighbours")
    moved = ends.join(smallest, "node")
    if larger:
        moved = moved.where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("low").alias("root"))
    else:
        moved = moved.select(F.col("root").alias("node"), F.col("low").alias("root")).unionByName(
            smallest.select("node", F.col("low").alias("root"))
        )
    return moved.where(F.col("node") != F.col("root")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and a sum over their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
