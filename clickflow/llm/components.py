"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.frames import join_lookup, checkpoint_and_clean_up
from clickflow.workspace import ScratchTable


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its ``component``.

    The smallest node of each component has no output row. Each iteration makes a node's smallest
    neighbour its parent, shortcuts the node to its grandparent, and rewires its other edges to the
    parents of their endpoints (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). This needs only min aggregations and many-to-one joins, so no task holds all
    edges of a high-degree node.
    """
    edges = ScratchTable(
        _canonicalize_edges(links, *map(F.col, links.columns)), "edges"
    )
    while True:
        with edges as edges_df:
            parents = checkpoint_and_clean_up(
                edges_df.groupBy("node").agg(F.min("other").alias("parent"))
            )
            joined = join_lookup(edges_df, F.col("node"), parents)
            joined = join_lookup(joined, F.col("other"), parents.toDF("node", "above"))
            is_parent_edge = F.col("other") == F.col("parent")
            if joined.filter(~is_parent_edge | F.isnotnull("above")).isEmpty():
                return parents.toDF("node", "component")
            new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
            edges = ScratchTable(
                _canonicalize_edges(joined, new_src, F.coalesce("above", "other")),
                "edges",
            )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``other``, minus self-loops."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    return df.filter(src != dst).select(*endpoints).distinct()
