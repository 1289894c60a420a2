"""Build a prefix trie of conversations to find shared leading turns and the savings from deduplicating them.

1. Each turn is hashed to a 128-bit digest. A prefix is keyed by the XOR of its turns' digests, each
   hashed with its depth. This is a cumulative aggregate, so even one very long conversation runs in parallel.
2. Identical prefixes are grouped into nodes. Map-side aggregation keeps a common prefix from becoming a hot key.
3. An Euler tour computes the leaf count and savings of every subtree, regardless of trie depth or fan-out.

Texts are shuffled only to break ties between turns with the same turn number in a conversation.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    struct,
)

from motecast.llm.euler_tour import with_subtree_sums
from motecast.llm.frames import (
    broadcast_if_small,
    join_salted,
    materialize,
    with_salt,
    salts,
)
from motecast.llm.list_ranking import BLOCK_ELEMENTS
from motecast.operators.frames import aggregate, with_columns
from motecast.session import get_shuffle_partitions

ROOT_NODE_ID = -1

_EMPTY_PREFIX = "named_struct('high', 0L, 'low', 0L)"
_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one *node* per distinct prefix of turns. A node's *members* are the conversations with that prefix.

    - ``nodes``: ``node`` and ``parent`` (ids local to this trie), ``conv_id`` (smallest member id),
      ``depth``, ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, ``n_tokens`` (size
      of the last turn), the subtree totals ``n_leaves`` and ``saved_tokens`` (tokens saved by storing
      each shared turn once), and the Euler tour positions ``enter`` and ``exit``.
    - ``endings``: each ``conv_id`` and its terminal ``node``. Identical conversations share a terminal node.
    - ``turns``: ``node``, ``enter``, ``exit``, ``depth``, ``role`` and ``text`` of every non-root
      node. Ordered by ``enter``, this is the corpus with shared prefixes deduplicated.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def _conversation_key() -> Column:
    """Wrap ``conv_id`` in a struct to get a null-safe join key."""
    return struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation")


def _with_turn_digest(turns: DataFrame, n_tokens: Column) -> DataFrame:
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    token_count = coalesce(n_tokens.cast("long"), lit(0)).alias("n_tokens")
    normalized = turns.select(_conversation_key(), "turn", *filled_cols, token_count)
    return with_columns(
        normalized,
        digest="unhex(left(sha2(concat(octet_length(role), ':', role, text), 256), 32))",
    )


def _drop_turn_texts(turns: DataFrame) -> DataFrame:
    """Drop role and text, keeping them as a ``wording`` tiebreaker only for duplicate turn numbers.

    The texts are scanned once, or twice if there are any ties.
    """
    keyed = with_columns(
        turns, slot="struct(conversation, turn)", wording="struct(role, text)"
    ).drop("role", "text")
    without_text = materialize(
        with_columns(keyed, wording="IF(false, wording, NULL)"), "digested-turns"
    )
    tied_keys = aggregate(without_text, ["slot"], "count(*) AS n_turns").where(
        "n_turns > 1"
    )
    if tied_keys.isEmpty():
        return without_text.drop("slot")
    tied_keys = broadcast_if_small(materialize(tied_keys, "ties"))
    tied_turns = materialize(keyed.join(tied_keys, "slot", "left_semi"), "tied-turns")
    return (
        without_text.join(tied_keys, "slot", "left_anti")
        .unionByName(tied_turns)
        .drop("slot")
    )


def _range_partition_turns(turns: DataFrame) -> DataFrame:
    """Range-partition the turns without their texts, adding a ``place`` id that increases by conversation and turn."""
    without_text = _drop_turn_texts(turns)
    sort_cols = ["conversation", "turn", "wording"]
    # Range bounds are collected on the driver. Truncating the text keeps them small and preserves sort order.
    range_cols = "conversation", "turn", "wording.role", left("wording.text", lit(64))
    partitioned = without_text.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), *range_cols
    ).sortWithinPartitions(*sort_cols)
    indexed = with_columns(
        partitioned,
        range_no="spark_partition_id()",
        place="monotonically_increasing_id()",
    )
    return materialize(indexed.drop("turn", "wording"), "ordered-turns")


def _with_running_totals(
    turns: DataFrame, total: str, merge_op: str, **exprs: str
) -> DataFrame:
    """Add a running aggregate of each expression per conversation.

    ``total`` is the SQL aggregate function, and ``merge_op`` is the operator that merges two partial results.
    """
    group_cols = ["conversation", "range_no"]
    preceding_window = "OVER (PARTITION BY conversation ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_window = "OVER (PARTITION BY conversation, range_no ORDER BY place ROWS UNBOUNDED PRECEDING)"
    subtotals = aggregate(
        turns,
        group_cols,
        *[f"{total}({expr}) AS {name}" for name, expr in exprs.items()],
    )
    # Only a partition's first conversation can start in an earlier one, so this has at most one row per partition.
    offsets = subtotals.selectExpr(
        *group_cols,
        *[f"{total}({name}) {preceding_window} AS {name}" for name in exprs],
    ).dropna()
    running_exprs = {
        name: f"coalesce({name}, 0L) {merge_op} {total}({expr}) {running_window}"
        for name, expr in exprs.items()
    }
    return with_columns(
        turns.join(broadcast(offsets), group_cols, "left"), **running_exprs
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``depth``, the hash of the prefix ending at it (``prefix``) and the parent hash (``before``)."""
    with_depth = _with_running_totals(
        _range_partition_turns(turns), "sum", "+", depth="1L"
    )
    hash_exprs = {"high": "xxhash64(depth, digest)", "low": "xxhash64(-depth, digest)"}
    parent_fields = ", ".join(
        f"{name} ^ {expr} AS {name}" for name, expr in hash_exprs.items()
    )
    hashed = _with_running_totals(with_depth, "bit_xor", "^", **hash_exprs)
    prefixes = with_columns(
        hashed, prefix="struct(high, low)", before=f"struct({parent_fields})"
    )
    return materialize(prefixes.drop("range_no", *hash_exprs), "prefixes")


def _with_parent_links(nodes: DataFrame) -> DataFrame:
    """Add ``n_children``, ``parent`` and ``parent_conv_id``, using a salted join between children and parents."""
    children = with_salt(
        nodes.where("depth > 0").selectExpr("node AS child", "before AS prefix"),
        "child",
    )
    child_counts = children.groupBy("prefix").agg(
        count("*").alias("n_children"), salts()
    )
    parents = nodes.selectExpr(
        "prefix", "node AS parent", "conv_id AS parent_conv_id"
    ).join(child_counts, "prefix")
    parent_links = join_salted(children, parents, ["prefix"]).selectExpr(
        "child AS node", "parent", "parent_conv_id"
    )
    linked = nodes.join(parent_links, "node", "left").join(
        parents.selectExpr("parent AS node", "n_children"), "node", "left"
    )
    return linked.fillna(0, "n_children").drop("prefix", "before")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    block_arcs: int = BLOCK_ELEMENTS,
) -> PrefixTrie:
    """Build the prefix trie from ``turns``, which has columns ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ``conv_id`` values that have no turns and end at the root.
    ``n_tokens`` is an expression for a turn's size and defaults to the text length in code points.
    ``block_arcs`` limits the number of Euler tour arcs ranked per task and affects only performance.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and texts are never truncated.
    Null ids form a single conversation, and a node's ``conv_id`` is null only if that is its sole member.
    Extra columns are ignored regardless of name. With no conversations, the trie has no nodes, not even a root.
    """
    hashed_turns = _with_turn_digest(
        turns, length("text") if n_tokens is None else n_tokens
    )
    prefixes = _compute_prefix_hashes(hashed_turns)
    nonempty_convs = prefixes.where("depth = 1").select("conversation")
    all_convs = (
        nonempty_convs
        if conversations is None
        else nonempty_convs.union(conversations.select(_conversation_key())).distinct()
    )
    root_members = with_columns(
        all_convs,
        place=f"{ROOT_NODE_ID}L",
        depth="0L",
        n_tokens="0L",
        prefix=_EMPTY_PREFIX,
    )
    members = prefixes.unionByName(root_members, allowMissingColumns=True)

    # A node's id is its first member's ``place``, so a conversation's unshared nodes are numbered in Euler tour order.
    agg_exprs = (
        "min(place) AS node",
        "min(conversation.conv_id) AS conv_id",
        "count(*) AS n_convs",
    )
    nodes = aggregate(
        members, ["prefix", "before", "depth"], *agg_exprs, "max(n_tokens) AS n_tokens"
    )
    nodes = materialize(nodes, "trie-nodes")
    node_metrics = {
        "n_leaves": "bigint(n_children = 0)",
        "saved_tokens": "(n_convs - 1) * n_tokens",
    }
    tour_nodes = with_subtree_sums(
        materialize(
            with_columns(_with_parent_links(nodes), **node_metrics), "trie-links"
        ),
        list(node_metrics),
        block_arcs,
    )

    last_prefixes = with_salt(
        aggregate(members, ["conversation"], "max_by(prefix, depth) AS prefix"),
        "conversation",
    )
    endings = join_salted(
        last_prefixes,
        last_prefixes.groupBy("prefix").agg(salts()).join(nodes, "prefix"),
        ["prefix"],
    )
    texts = hashed_turns.select("conversation", "digest", "role", "text").distinct()
    turn_nodes = tour_nodes.join(
        prefixes.selectExpr("place AS node", "conversation", "digest"), "node"
    )
    return PrefixTrie(
        nodes=tour_nodes,
        endings=endings.select("conversation.conv_id", "node"),
        turns=turn_nodes.join(texts, ["conversation", "digest"]).select(
            "node", "enter", "exit", "depth", "role", "text"
        ),
    )


def _hash_id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, str]]:
        chunks = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if i else ids).encode())
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), ["node", "ends_sha256"])


def with_terminal_checksums(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the sorted, comma-joined, non-null ids ending at each node.

    The ids are concatenated into small chunks in parallel. SHA-256 is sequential, so each node's chunks
    are streamed through one hash in order and are never all held in memory.
    """
    ids_expr = "array_join(sort_array(collect_list(conv_id)), ',') AS ids"
    chunks = aggregate(
        trie.endings.dropna(), ["node", "shiftright(conv_id, 12) AS stretch"], ids_expr
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "stretch")
    digests = sorted_chunks.mapInArrow(_hash_id_lists, "node long, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )
