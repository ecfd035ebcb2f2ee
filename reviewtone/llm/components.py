"""Connected components by iterative graph contraction, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from reviewtone.runtime import StagingArea


def connected_components(edges: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each ``node`` to its ``root``, given edges between ``node`` and ``other``.

    The root is the smallest node in a component and has no output row of its own. Each iteration
    merges every node into its smallest neighbour and relabels the edges with the roots. Both sides
    of every join are materialized so that adaptive query execution can split the skewed partitions
    of high-degree nodes across tasks.
    """
    roots = None
    edges = staging.store(_orient_edges(edges), "edges")
    while roots is None or not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root")), staging
        )
        if roots is None:
            roots = parents
        else:
            roots = staging.store(
                replace_with_roots(roots, parents, "root").unionByName(parents), "roots"
            )
        contracted_edges = replace_with_roots(
            replace_with_roots(edges, parents, "node"), parents, "other"
        )
        edges = staging.store(_orient_edges(contracted_edges).distinct(), "edges")
    return roots


def replace_with_roots(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select(col("node").alias(column), col("root").alias("new_root"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("new_root", column)).select(*df.columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return edges.filter(col("node") != col("other")).select(*endpoints)


def _compress_paths(parents: DataFrame, staging: StagingArea) -> DataFrame:
    """Point each node at its grandparent (pointer jumping) until every node points at a root."""
    parents = staging.store(parents.withColumn("before", col("node")), "parents")
    while not parents.filter(col("root") != col("before")).isEmpty():
        grandparents = replace_with_roots(
            parents.withColumn("before", col("root")), parents, "root"
        )
        parents = staging.store(grandparents, "parents")
    return parents.drop("before")
