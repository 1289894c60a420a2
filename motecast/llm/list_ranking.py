"""Distributed list ranking: prefix sums over linked lists whose elements are spread across partitions.

Lists are contracted level by level. Each task takes a bounded *block* of elements and contracts every
chain within it to a single element that holds the chain's totals. Once each list is a single element, the
levels are expanded in reverse: an element's prefix sum is its chain's prefix sum plus its offset in the chain.

The caller assigns the initial blocks and can exploit any known locality. At later levels, each element is
assigned to the block of whichever of its two links has the higher hash. A third of all links are selected by
both endpoints, so each level is at most about two thirds the size of the previous one and total work is linear.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from motecast.llm.frames import materialize

BLOCK_ELEMENTS = 1 << 16

# Enough levels to contract any list that fits on a cluster.
_MAX_LEVELS = 200


def _contract_chains(block: pa.Table, weights: Sequence[str]) -> pa.Table:
    """Return each element's ``chain`` and offsets within it. Chain heads also hold the chain's totals and ``next``."""
    indices = np.arange(len(block))
    weight_matrix = np.stack([block[name].to_numpy() for name in weights], axis=1)
    successors = (
        pc.index_in(block["next"], block["element"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    linked = indices[successors >= 0]
    tails = indices[successors < 0]

    # Pointer jumping: ``offsets`` sums the weights from ``head`` (inclusive) to the current element (exclusive).
    head = indices.copy()
    offsets = np.zeros_like(weight_matrix)
    head[successors[linked]], offsets[successors[linked]] = (
        linked,
        weight_matrix[linked],
    )
    for _ in range(len(block).bit_length()):
        head, offsets = head[head], offsets + offsets[head]
    if np.isin(head, successors).any():
        raise ValueError("the elements form a cycle")

    tail_by_head = indices.copy()
    tail_by_head[head[tails]] = tails
    tail_indices = pa.array(tail_by_head, mask=head != indices)
    columns = {
        "element": block["element"],
        "chain": block["element"].take(head),
        "next": block["next"].take(tail_indices),
    }
    for name, offset, weight in zip(weights, offsets.T, weight_matrix.T):
        columns |= {
            f"{name}_offset": offset,
            name: pa.array(offset + weight).take(tail_indices),
        }
    return pa.table(columns)


def _contracted(elements: DataFrame, weights: Sequence[str]) -> DataFrame:
    schema = ", ".join(
        [
            "element long, chain long, next long",
            *(f"{w}_offset long, {w} long" for w in weights),
        ]
    )
    return materialize(
        elements.groupBy("block").applyInArrow(
            lambda table: _contract_chains(table, weights), schema
        ),
        "chains",
    )


def compute_prefix_sums(
    elements: DataFrame, weights: Sequence[str], block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """Compute the exclusive prefix sum of each ``weights`` column for every ``element`` along its linked list.

    ``elements`` has integer columns: a unique ``element``, its successor ``next`` (null at the tail), the
    ``weights``, and an initial ``block`` shared by up to about ``block_elements`` rows. Block assignment only
    affects performance. A weight of 1 yields the rank. Any number of lists is supported; a cycle raises an error.
    """
    levels = [
        _contracted(elements.select("element", "next", "block", *weights), weights)
    ]
    for level in count():
        chains = levels[-1].where("element = chain").select("element", "next", *weights)
        n_chains, n_links = chains.selectExpr("count(*)", "count(next)").first()
        if not n_links:
            break
        if level == _MAX_LEVELS:
            raise ValueError("some element's next one is missing")
        # A link is identified by its target element.
        incoming_hash, outgoing_hash = (
            f"xxhash64({level}, {link})" for link in ("element", "next")
        )
        selected_link = (
            f"IF(next IS NULL OR {incoming_hash} > {outgoing_hash}, element, next)"
        )
        block = expr(
            f"pmod(xxhash64({selected_link}, {level}, 0), {-(-n_chains // block_elements)})"
        )
        levels.append(_contracted(chains.withColumn("block", block), weights))

    prefix_sums = levels.pop().selectExpr(
        "element", *[f"{name}_offset AS {name}" for name in weights]
    )
    for offsets in reversed(levels):
        joined = offsets.drop(*weights).join(
            prefix_sums.withColumnRenamed("element", "chain"), "chain"
        )
        prefix_sums = materialize(
            joined.selectExpr(
                "element", *[f"{w} + {w}_offset AS {w}" for w in weights]
            ),
            "ranks",
        )
    return prefix_sums
