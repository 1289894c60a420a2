"""Pack conversations so that shared turns are stored once, and unpack them again.

When conversations are ordered by their end nodes in the trie's Euler tour, those that share a
node form a contiguous range. A turn therefore needs only an offset and a count to identify its
conversations, and unpacking is a single join with no tree traversal, regardless of depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from motecast.llm.frames import (
    join_salted,
    join_lookup_table,
    materialize,
    with_salt,
    salts,
    with_cumulative_offsets,
)
from motecast.llm.prefix_trie import PrefixTrie
from motecast.operators.frames import aggregate, with_columns

_CHUNK_SIZE = 1024


def pack(trie: PrefixTrie) -> DataFrame:
    """Flatten the trie into ``position``, ``n_convs``, ``depth``, ``conv_id``, ``role`` and ``text`` columns.

    Rows with depth 0 map a ``conv_id`` to its ``position``. Every other row is the turn shared at
    that depth by the ``n_convs`` conversations starting at ``position``. An empty trie returns no rows.
    """
    nodes = trie.nodes.select("node", "enter", "n_convs")
    members = join_lookup_table(trie.endings, nodes.drop("n_convs"), ["node"])
    tour_entries = with_columns(members, n_convs="1L", is_member="true").unionByName(
        with_columns(nodes, conv_id="bigint(NULL)", is_member="false")
    )
    sort_keys = ["enter", "is_member", "conv_id"]
    increment = col("is_member").cast("long")
    positioned = with_cumulative_offsets(
        materialize(tour_entries, "tour-stops"), [], sort_keys, increment, "position"
    )
    id_rows = positioned.where("is_member").selectExpr(
        "position", "n_convs", "0L AS depth", "conv_id"
    )
    turn_rows = positioned.where("NOT is_member").join(trie.turns, "node")
    return id_rows.unionByName(
        turn_rows.select("position", "n_convs", "depth", "role", "text"),
        allowMissingColumns=True,
    )


def unpack(packed: DataFrame, chunk_size: int = _CHUNK_SIZE) -> DataFrame:
    """Expand the output of ``pack`` into ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

    Values are returned as stored in the trie, so a null role or text is an empty string, and a
    conversation without turns has no rows. Other columns are ignored.

    ``chunk_size`` affects only performance: a shared text is shuffled once per ``chunk_size``
    conversations, and long conversations are salted in chunks of that many turns.
    """
    ids_expr = "sort_array(collect_list(struct(position, conv_id))).conv_id AS ids"
    ids_by_chunk = aggregate(
        packed.where("depth = 0"), [f"position DIV {chunk_size} AS stretch"], ids_expr
    )
    chunks_expr = f"explode(sequence(position DIV {chunk_size}, (position + n_convs - 1) DIV {chunk_size})) AS stretch"
    turns = packed.where("depth > 0").selectExpr(
        "position", "n_convs", "depth", "role", "text", chunks_expr
    )
    salted = with_salt(turns, expr(f"depth DIV {chunk_size}"))
    joined = join_salted(
        salted,
        salted.groupBy("stretch").agg(salts()).join(ids_by_chunk, "stretch"),
        ["stretch"],
    )
    conv_id_expr = "explode(slice(ids, greatest(start, 0) + 1, least(n_convs + least(start, 0), size(ids)))) AS conv_id"
    with_offsets = with_columns(joined, start=f"position - stretch * {chunk_size}")
    return with_offsets.selectExpr(conv_id_expr, "depth - 1 AS turn", "role", "text")
