"""Brute-force reference implementations shared by several tests."""

from collections.abc import Iterable


def find_connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
