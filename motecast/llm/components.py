"""Connected components of a graph of near-duplicate links.

Each task first reduces its edges to a spanning forest. The forests are then merged by
alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014), which never increase the number of edges.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from motecast.llm.frames import materialize, with_group_aggregates


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. ``roots[i]`` is the smallest node connected to node i."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "other", F.min("other").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(node, lowest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
    )
    return bounds.where("lowest < node AND lowest < highest").count() == 0


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map links (``node``, ``other``) to (``node``, ``root``), omitting the root (smallest node) of each component."""
    oriented = links.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(oriented.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "links")
    return edges.withColumnRenamed("other", "root")


def with_component_leaders(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``leader``, the smallest ``first_member`` in each node's component. Expects one row per ``node``."""
    with_roots = nodes.join(find_component_roots(links), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    leader = F.min("first_member").alias("leader")
    return with_group_aggregates(
        materialize(with_roots, "components"), ["root"], "node", leader
    ).drop("root")
