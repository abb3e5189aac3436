"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from feira.llm.corpus import persist_to_storage
from feira.sources.parquet import WriteResult, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Root nodes are omitted. Two steps alternate until the graph is a set of stars, which takes a
    logarithmic number of iterations: each edge is redirected to the minimum neighbour of its
    smaller endpoint (pointer jumping), and each node's smaller neighbours are relinked to the
    smallest of them. Both steps are a min aggregation and a join on materialized tables, which
    Spark can split, so a node's neighbours are never collected in a single task.
    """
    pairs = edge_list.toDF("a", "b").filter("a <> b")
    edges = persist_to_storage(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while True:
        min_neighbours = _find_min_neighbours(edges)
        next_hops = min_neighbours.read().selectExpr("node AS root", "least")
        jump_result = materialize(
            edges.join(next_hops, "root", "left"), moved="count(least)"
        )
        if not jump_result.figures["moved"] and jump_result.rows == min_neighbours.rows:
            return edges
        edges = jump_result.read().selectExpr("node", "coalesce(least, root) AS root")
        if jump_result.rows > min_neighbours.rows:
            relinked = edges.join(_find_min_neighbours(edges).read(), "node")
            relinked = relinked.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            )
            edges = persist_to_storage(relinked.distinct())


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the root of ``node_col`` as ``output_col``; an isolated node is its own root."""
    joined = df.join(
        roots.select("node", "root").toDF(node_col, output_col), node_col, "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _find_min_neighbours(edges: DataFrame) -> WriteResult:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))
