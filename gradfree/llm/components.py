"""Connected components by alternating large-star and small-star.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is a
partial aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from gradfree.llm.joins import join_summaries
from gradfree.llm.workspace import Workspace

LINKS_SCHEMA = "node bigint, parent bigint"


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (``node``, ``parent``) edges, map each node to the smallest node in its component.

    The smallest node itself has no output row. Edges with a null endpoint are ignored.
    """
    endpoints = ("node", "parent")
    oriented = links.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = workspace.store(oriented.filter(col("node") != col("parent")))
    while not _is_star_forest(edges):
        edges = workspace.store(_large_star(_small_star(edges)))
    return _min_parent_per_node(edges).withColumnRenamed("lowest", "parent")


def with_component(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of the node in ``id_col``. Isolated nodes use their own id."""
    parents = components.select(
        col("node").alias(id_col), col("parent").alias("component_id")
    )
    labelled = df.join(parents, id_col, "left")
    return labelled.withColumn("component_id", coalesce("component_id", id_col))


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = join_summaries(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_summaries(edges, _min_parent_per_node(edges), "node")
    return joined.select(node.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has a single parent, treating each parent as its own parent."""
    by_node = edges.union(edges.select("parent", "parent")).groupBy("node")
    return (
        by_node.agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
