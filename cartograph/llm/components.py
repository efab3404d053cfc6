"""Connected components of a large graph by repeated re-linking of neighbours to their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.llm.tables import stored


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them: all larger ones, or the smaller ones and itself."""
    if larger:
        edges = edges.union(edges.select("b", "a"))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    near = edges.join(smallest, F.col("a") == F.col("node"))
    if larger:
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        near = near.select("b", "root").union(smallest.select("node", "root")).toDF("a", "b")
    return near.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node, root for every node of the undirected ``edges`` (a, b: bigint) that isn't its component's smallest.

    The rounds grow with the logarithm of the longest path; each is written to the shared folder.
    """
    edges = stored(edges.where("a <> b"), "links")
    mark = None
    while True:
        edges = stored(_relink(_relink(edges, True), False), "links")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == mark:
            return edges.toDF("node", "root")
        mark = found
