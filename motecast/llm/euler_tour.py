"""Compute all subtree sums of a tree using the Euler tour technique (Tarjan and Vishkin, 1985).

An Euler tour *enters* each node, visits its children, and *exits* it. A subtree is therefore a
contiguous range of the tour, and its sum is the difference of two prefix sums. The number of
Spark jobs is independent of the tree's depth, and no task has to collect all children of a node.

Arc IDs are assigned so that the arcs entering a node's children are consecutive and followed by
the node's own exit arc. Each arc's successor can then be computed without looking up another node:
an exit arc points to the ID after the node's enter arc, and an enter arc to the node's first outgoing arc.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from motecast.llm.frames import materialize, with_cumulative_offsets
from motecast.llm.list_ranking import BLOCK_ELEMENTS, compute_prefix_sums


def _with_arc_ids(nodes: DataFrame) -> DataFrame:
    """Add the ``enter_arc`` and ``exit_arc`` IDs of each node."""
    arcs = nodes.selectExpr("node", "parent", "explode(array(false, true)) AS is_exit")
    arcs = arcs.selectExpr("IF(is_exit, node, parent) AS origin", "is_exit", "node")
    indexed_arcs = with_cumulative_offsets(
        arcs, [], ["origin", "is_exit", "node"], lit(1), "arc"
    )
    arc_id_aggs = [
        expr(
            f"max(arc) FILTER (WHERE is_exit = {direction == 'exit'}) AS {direction}_arc"
        )
        for direction in ("enter", "exit")
    ]
    return materialize(
        nodes.join(indexed_arcs.groupBy("node").agg(*arc_id_aggs), "node"), "arcs"
    )


def _build_euler_tour(
    nodes: DataFrame, weight_cols: Sequence[str], arcs_per_block: int
) -> DataFrame:
    """Build the tour as a linked list of arcs. Each arc has ``step`` 1, and enter arcs carry the node's weights."""
    common_exprs = "1L AS step", f"floor(node / {max(arcs_per_block // 2, 1)}) AS block"
    enter_arcs = nodes.selectExpr(
        "enter_arc AS element",
        "exit_arc - n_children AS next",
        *common_exprs,
        *weight_cols,
    )
    exit_arcs = nodes.selectExpr(
        "exit_arc",
        "IF(parent IS NULL, NULL, enter_arc + 1)",
        *common_exprs,
        *["0L"] * len(weight_cols),
    )
    return enter_arcs.union(exit_arcs)


def with_subtree_sums(
    nodes: DataFrame, weight_cols: Sequence[str], arcs_per_block: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Replace the integer columns ``weight_cols`` with their sums over each node's subtree, including the node itself.

    ``nodes`` is scanned several times and must have a unique integer ``node`` ID, its ``parent``
    (null for a root) and ``n_children``. Children are visited in ID order, and performance is
    best when nodes that are adjacent in the tour have nearby IDs.

    Also adds ``enter`` and ``exit``, the zero-based positions of the node's arcs in its tree's tour.
    A node is a descendant of another if and only if its positions lie between the other's.
    Empty input produces empty output.
    """
    nodes_with_arcs = _with_arc_ids(nodes)
    prefix_sums = compute_prefix_sums(
        _build_euler_tour(nodes_with_arcs, weight_cols, arcs_per_block),
        ["step", *weight_cols],
        arcs_per_block,
    )
    for direction in ("enter", "exit"):
        arc_sums = prefix_sums.select(
            col("element").alias(f"{direction}_arc"),
            struct("step", *weight_cols).alias(f"at_{direction}"),
        )
        nodes_with_arcs = nodes_with_arcs.join(arc_sums, f"{direction}_arc")
    output_exprs = [
        f"at_exit.{name} - at_enter.{name} AS {name}" if name in weight_cols else name
        for name in nodes.columns
    ]
    return nodes_with_arcs.selectExpr(
        *output_exprs, "at_enter.step AS enter", "at_exit.step AS exit"
    )
