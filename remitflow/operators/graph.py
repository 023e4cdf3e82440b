"""Connected components of an undirected graph that is too large for one machine.

Each round every node is hooked to its smallest neighbour if that is smaller
than itself, the resulting trees are flattened by pointer jumping, and the
edges are redrawn between their roots. Trees of any depth flatten in a
logarithmic number of jumps and every round joins neighbouring trees, so long
chains need few rounds. All steps are joins and aggregates; lineage is cut by
writing each round's small tables to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.sources.sinks import stored


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` holds undirected edges between comparable ids ``src`` and
    ``dst``; edges with a null end are ignored, repeated ones and loops are
    allowed. Returns ``node`` and ``component``.
    """
    ends = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna(), "edges")
    labels = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn(
        "component", F.col("node"))
    links = stored(_redrawn(ends), "links")
    while not links.isEmpty():
        roots = _flattened(links.groupBy("high").agg(F.min("low").alias("root")))
        labels = stored(_replaced(labels, "component", roots), "labels")
        links = stored(_redrawn(_replaced(_replaced(links, "low", roots), "high", roots)), "links")
    return labels


def _redrawn(links: DataFrame) -> DataFrame:
    a, b = links.columns
    return links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _replaced(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Put each node's root, if it has one, in its place."""
    found = roots.select(F.col("high").alias("_node"), F.col("root").alias("_root"))
    return (rows.join(found, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).select(*rows.columns))


def _flattened(parents: DataFrame) -> DataFrame:
    """Let every node (``high``) point to the root of its tree."""
    while True:
        parents = stored(parents, "parents")
        once = _replaced(parents, "root", parents)
        nodes = parents.select(F.col("high").alias("_inner"))
        inner = parents.join(nodes, F.col("root") == F.col("_inner"), "left_semi")
        if inner.isEmpty():
            return parents
        parents = once
