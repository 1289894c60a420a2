"""Tests for list ranking, Euler tours and the conversation trie against sequential traversals of synthetic data."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from motecast.llm import list_ranking, plans, plans_sql
from motecast.llm.euler_tour import with_subtree_sums
from motecast.llm.prefix_trie import build_trie, with_terminal_checksums
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    run_corpus_sql,
    make_df_from_tuples,
    add_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REPORT_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def group_dialogues(rows: list[tuple]) -> dict:
    dialogues = defaultdict(tuple)
    for conv_id, _, *message in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        dialogues[conv_id] += (tuple(field or "" for field in message),)
    return dict(dialogues)


def build_reference_trie(dialogues: dict) -> Counter:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in dialogues.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_row(prefix: tuple) -> tuple:
        node_ids, parent_ids = (
            sorted(set(ids_by_prefix[key]) - {None}) for key in (prefix, prefix[:-1])
        )
        checksum = hashlib.sha256(
            ",".join(str(c) for c in node_ids if dialogues[c] == prefix).encode()
        ).hexdigest()
        stats = (
            len(ids_by_prefix[prefix]),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
        )
        return (
            min(node_ids, default=None),
            len(prefix),
            min(parent_ids, default=None) if prefix else None,
            *stats,
            checksum,
        )

    return Counter(map(build_row, ids_by_prefix))


def report(trie) -> Counter:
    return Counter(
        map(tuple, with_terminal_checksums(trie).select(*REPORT_COLUMNS).collect())
    )


def test_ranks_lists_across_blocks_with_bounded_block_size_and_linear_work(
    spark, monkeypatch
):
    rng = random.Random(1)
    rows = []
    expected = []
    block_sizes = []
    ids = rng.sample(range(-(10**12), 10**12), 1200)
    for chain in (ids[:1], ids[1:100], ids[100:]):
        weights = [rng.randint(-9, 9) for _ in chain]
        rows += [
            (*links, rng.randrange(12), 1, w)
            for *links, w in zip(chain, [*chain[1:], None], weights)
        ]
        expected += zip(chain, range(len(chain)), accumulate(weights, initial=0))

    def contraction_spy(elements, weights, original=list_ranking._contracted):
        block_sizes.append(
            [size for _, size in elements.groupBy("block").count().collect()]
        )
        return original(elements, weights)

    monkeypatch.setattr(list_ranking, "_contracted", contraction_spy)
    elements = make_df_from_tuples(
        "element long, next long, block long, rank long, weight long", rows
    )
    assert_same_rows(
        list_ranking.compute_prefix_sums(
            elements, ["rank", "weight"], block_elements=100
        ),
        expected,
    )
    assert (
        len(block_sizes) > 3
        and max(map(max, block_sizes)) < 160
        and sum(map(sum, block_sizes)) < 4 * len(ids)
    )


def test_list_ranking_raises_on_cycle(spark):
    cycle_df = make_df_from_tuples(
        "element long, next long, block long, rank long",
        [(n, (n + 1) % 4, n, 1) for n in range(4)],
    )
    with pytest.raises(Exception, match="form a cycle"):
        list_ranking.compute_prefix_sums(cycle_df, ["rank"])


def test_euler_tour_of_forest_matches_depth_first_search(spark):
    rng = random.Random(2)
    children = defaultdict(list)
    expected = []
    ids = rng.sample(range(1000), 300)
    parents = {
        node: rng.choice([ids[0], ids[i - 1], rng.choice(ids[:i])])
        for i, node in enumerate(ids)
        if i > 1
    }
    for node in sorted(parents):
        children[parents[node]].append(node)

    def dfs(node: int, enter: int) -> tuple[int, int]:
        total, position = node, enter + 1
        for child in children[node]:
            subtree_sum, position = dfs(child, position)
            total += subtree_sum
        expected.append((node, total, enter, position))
        return total, position + 1

    for root in ids[:2]:
        dfs(root, 0)
    rows = [(node, parents.get(node), len(children[node]), node) for node in ids]
    nodes = make_df_from_tuples(
        "node long, parent long, n_children long, weight long", rows
    )
    assert_same_rows(
        with_subtree_sums(nodes, ["weight"], 200).select(
            "node", "weight", "enter", "exit"
        ),
        expected,
    )


def test_trie_matches_reference_for_branching_deep_and_edge_case_conversations(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-9000, 20_000), 300)
    rows = [
        (c, t, rng.choice("uuua"), rng.choice(["hi", "\U0001f642é"]))
        for c in ids
        for t in range(1 + c % 5)
    ]
    # Two conversations that each span several ranges and diverge only at the last turn.
    rows += [
        (c, t, "u", f"{t % 7}{c if t == 399 else ''}")
        for c in (30_000, 30_001)
        for t in range(400)
    ]
    long_text = "x" * 200_000
    rows += [
        *[
            (40_000, None, None, None),
            (40_000, 0, "u", long_text + "b"),
            (40_000, 0, "u", long_text + "a"),
        ],
        *[
            (40_001, -5, "", ""),
            (40_001, 1, "u", long_text + "a"),
            (40_001, 2, "u", long_text + "b"),
        ],
        *[
            (40_002, 1, "ab", "c"),
            (40_003, 1, "a", "bc"),
            (40_004, 1, "a", "bc"),
            (40_004, 1, "a", "bc"),
        ],
        *[
            (40_005, 1, "u", "one"),
            (40_005, 2, "u", "two"),
            (40_006, 1, "u", "two"),
            (40_006, 2, "u", "one"),
        ],
        *[(None, 1, "u", "hi"), (None, 2, "u", "alone")],
    ]
    dialogues = group_dialogues(rows) | {50_000: ()}
    turns = add_conflicting_columns(
        make_df_from_tuples(TURNS_SCHEMA, rng.sample(rows, len(rows)))
    )
    trie = build_trie(
        turns,
        make_df_from_tuples("conv_id int", [(50_000,), (40_000,), (50_000,)]),
        block_arcs=256,
    )
    assert report(trie) == build_reference_trie(dialogues)

    # Every conversation can be reconstructed from the deduplicated turns and its terminal node.
    path, prefix_by_node = [], {-1: ()}
    for turn in trie.turns.orderBy("enter").collect():
        path[turn.depth - 1 :] = [(turn.role, turn.text)]
        prefix_by_node[turn.node] = tuple(path)
    assert {
        conv_id: prefix_by_node[node] for conv_id, node in trie.endings.collect()
    } == dialogues


def test_saved_tokens_uses_custom_token_count_column(spark):
    turns = make_df_from_tuples(
        f"{TURNS_SCHEMA}, cost int",
        [(conv_id, 0, "u", "hello", 2) for conv_id in range(4)],
    )
    assert_same_rows(
        build_trie(turns, n_tokens=col("cost")).nodes.select("depth", "saved_tokens"),
        [(0, 6), (1, 6)],
    )


@pytest.mark.parametrize("ids", [[], [2, 10]])
def test_handles_empty_turns_table(spark, ids):
    trie = build_trie(
        make_df_from_tuples(TURNS_SCHEMA, []),
        make_df_from_tuples("conv_id long", [(conv_id,) for conv_id in ids]),
    )
    assert report(trie) == build_reference_trie(dict.fromkeys(ids, ()))


def test_plan_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    expected = run_corpus_sql(
        plans_sql.SHARED_CONVERSATION_PREFIXES, data_dir, "conversations"
    )
    assert_same_rows(plans.shared_conversation_prefixes(spark, str(data_dir)), expected)
