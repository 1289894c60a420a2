"""Select a page's main content using its markup and the frequency of its subtrees across the host's pages."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from motecast.llm.html_labels import Label, parse_labels
from motecast.llm.html_tree import HEADING_TAGS, PROSE_TAGS, Node

# ARIA roles that identify main content and boilerplate.
_CONTENT_ROLES = ("article", "main")
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar alert dialog".split()
)

# Comments and ads vary between pages, so frequency counts can't detect them, and they may appear inside an article.
_COMMENT_AND_AD_LABELS = frozenset({Label.COMMENTS, Label.ADVERT})

_LIST_ITEM_TAGS = frozenset("li dt dd".split())
_TABLE_PART_TAGS = frozenset("caption thead tr th td".split())


@dataclass(frozen=True)
class TemplateRule:
    """Frequency thresholds for classifying a subtree as part of a site's template.

    A subtree must occur on at least ``min_pages`` pages and at least ``min_share`` of the host's pages.
    Authors quote the same passages and sites republish articles, so prose and its containers use
    the stricter ``min_prose_pages`` and ``min_prose_share`` thresholds.
    """

    min_pages: int = 3
    min_share: float = 0.01
    min_prose_pages: int = 5
    min_prose_share: float = 0.7

    def applies(self, n_pages: int, n_host_pages: int, is_prose: bool) -> bool:
        """Return whether a subtree that occurs on ``n_pages`` of a host's pages is part of its template."""
        if is_prose:
            return n_pages >= max(
                self.min_prose_pages, self.min_prose_share * n_host_pages
            )
        return n_pages >= max(self.min_pages, self.min_share * n_host_pages)


def _collect_subtrees(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return the members of ``nodes`` that are in ``roots``, along with their descendants."""
    collected = set()
    for node in nodes:
        if node in roots or node.parent in collected:
            collected.add(node)
    return collected


def _collect_with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return the given nodes and all their ancestors."""
    collected = set()
    for node in nodes:
        while node and node not in collected:
            collected.add(node)
            node = node.parent
    return collected


def _remove_subtrees(nodes: list[Node], roots: set[Node]) -> list[Node]:
    if not roots:
        return nodes
    to_remove = _collect_subtrees(nodes[1:], roots)
    return [node for node in nodes if node not in to_remove]


def _sum_subtrees(
    nodes: list[Node], value_fn: Callable[[Node], int]
) -> Mapping[Node, int]:
    totals = defaultdict(int)
    for node in reversed(nodes):
        totals[node] += value_fn(node)
        totals[node.parent] += totals[node]
    return totals


def _non_link_text_length(node: Node) -> int:
    return len(node.text) - node.n_linked


def _filter_by_role(nodes: list[Node], *roles: str) -> set[Node]:
    return {node for node in nodes if node.role and node.role in roles}


def _get_node_labels(node: Node, in_article: bool) -> set[Label]:
    """Return the labels derived from a node's class and id.

    The id of a heading, a section or a node inside an article usually names a topic. It is ignored
    for headings, and only counts towards comment and ad labels in the other two cases.
    """
    id_labels = (
        set()
        if node.tag in HEADING_TAGS
        else parse_labels(node.attributes.get("id", ""))
    )
    id_is_topic = in_article or node.tag == "section"
    return parse_labels(node.attributes.get("class", "")) | (
        id_labels & _COMMENT_AND_AD_LABELS if id_is_topic else id_labels
    )


def _find_content_containers(nodes: list[Node], candidates: set[Node]) -> set[Node]:
    """Return the boilerplate ``candidates`` that clearly contain the main content and must be kept despite their labels."""
    text_len = _sum_subtrees(nodes, _non_link_text_length)
    containers = {
        node for node in candidates if text_len[node] == text_len[nodes[0]] > 0
    }
    if candidates.isdisjoint(
        _collect_with_ancestors(
            node
            for node in nodes
            if node.tag in HEADING_TAGS or node.role in _CONTENT_ROLES
        )
    ):
        return containers
    h1_containers = _collect_with_ancestors(node for node in nodes if node.tag == "h1")
    containers |= {
        node
        for node in h1_containers
        if node.role == "article" or 2 * text_len[node] > text_len[nodes[0]]
    }

    # Exclude comments and ads: comments can be much longer than the article and are often marked up as articles too.
    content_nodes = _remove_subtrees(
        nodes,
        {
            node
            for node in candidates
            if _get_node_labels(node, False) & _COMMENT_AND_AD_LABELS
        },
    )
    text_len = _sum_subtrees(content_nodes, _non_link_text_length)
    top_heading_tag = min(
        (node.tag for node in content_nodes if node.tag in HEADING_TAGS), default=None
    )
    n_top_headings = _sum_subtrees(
        content_nodes, lambda node: node.tag == top_heading_tag
    )
    majority_text_nodes = [
        node
        for node in content_nodes
        if 2 * text_len[node] > text_len[content_nodes[0]]
    ]
    containers |= {
        node
        for node in majority_text_nodes
        if node.role == "article"
        or n_top_headings[node] == n_top_headings[content_nodes[0]] > 0
    }
    return candidates & _collect_with_ancestors(
        containers | _filter_by_role(nodes, "main")
    )


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Remove subtrees marked as boilerplate by their tag, ARIA role, or full class name or id."""
    nodes = _remove_subtrees(nodes, _filter_by_role(nodes, *_BOILERPLATE_ROLES))
    article_nodes = _collect_subtrees(nodes, _filter_by_role(nodes, "article"))
    labels = {
        node: _get_node_labels(node, node in article_nodes)
        for node in nodes
        if node.attributes
    }
    if headers := {
        node
        for node in nodes
        if node.tag == "header" or Label.HEADER in labels.get(node, ())
    }:
        content_roots = _filter_by_role(nodes, *_CONTENT_ROLES)
        nodes = _remove_subtrees(
            nodes,
            headers
            - _collect_subtrees(nodes, content_roots)
            - _collect_with_ancestors(content_roots),
        )
    candidates = {
        node
        for node in nodes
        if node.tag == "form" or node in labels and labels[node] - {Label.HEADER}
    }
    return _remove_subtrees(
        nodes, candidates and candidates - _find_content_containers(nodes, candidates)
    )


def _find_semantic_content(nodes: list[Node]) -> list[Node]:
    """Return the content marked with the ``article`` or ``main`` role, or an empty list if there is none."""
    for role in _CONTENT_ROLES:
        if role_nodes := _collect_subtrees(nodes, _filter_by_role(nodes, role)):
            candidate_roots = {
                node for node in role_nodes if node.parent not in role_nodes
            }
            # Teasers for other pages are often marked up as articles too, but they are short and have no h1.
            if not (
                roots := candidate_roots
                & _collect_with_ancestors(
                    node for node in role_nodes if node.tag == "h1"
                )
            ):
                text_len = _sum_subtrees(nodes, lambda node: len(node.text))
                roots = {
                    root
                    for root in candidate_roots
                    if 5 * text_len[root] * len(candidate_roots) >= text_len[nodes[0]]
                }
            if selected := _collect_subtrees(nodes, roots):
                return [node for node in nodes if node in selected]
    return []


def _infer_main_content(nodes: list[Node]) -> list[Node]:
    """Remove link-dense blocks, then select the smallest element with an h1 and at least 30% of the non-link text."""
    text_len = _sum_subtrees(nodes, _non_link_text_length)
    link_len = _sum_subtrees(nodes, lambda node: node.n_linked)
    menu_candidates = (node for node in nodes if node.tag in ("div", "ul", "ol", "td"))
    menus = _collect_subtrees(
        nodes, {node for node in menu_candidates if link_len[node] > 2 * text_len[node]}
    )
    menus -= _collect_with_ancestors(
        node
        for node in nodes
        if node.tag in ("p", "h1") and text_len[node] > link_len[node]
    )
    nodes = [node for node in nodes if (node if node.tag else node.parent) not in menus]
    h1_nodes = [node for node in nodes if node.tag == "h1"]
    h1_ancestors = _collect_with_ancestors(node.parent for node in h1_nodes)
    min_text_len = max(
        0.3 * text_len[nodes[0]], sum(text_len[node] for node in h1_nodes) + 1
    )
    content_root = next(
        (
            node
            for node in reversed(nodes)
            if node in h1_ancestors and text_len[node] >= min_text_len
        ),
        nodes[0],
    )
    content_nodes = _collect_subtrees(nodes, {content_root})
    return (
        [node for node in nodes if node in content_nodes]
        if content_nodes.issuperset(h1_nodes[1:])
        else nodes
    )


def _join_text_lines(nodes: Iterable[Node]) -> str:
    return "\n".join(node.text for node in nodes if node.text)


def extract_page_text(nodes: list[Node]) -> str:
    """Extract the main text using only the page's own markup, without host-level statistics."""
    nodes = _remove_boilerplate(nodes)
    return _join_text_lines(_find_semantic_content(nodes) or _infer_main_content(nodes))


def _find_common_phrases(nodes: list[Node], recurring: set[Node]) -> set[Node]:
    """Find individual headings, list items and table cells that recur but are content, e.g. "Method" and "salt" in recipes."""
    candidates = {
        node
        for node in recurring
        if node.tag in HEADING_TAGS
        or node.tag in _LIST_ITEM_TAGS
        or node.tag in _TABLE_PART_TAGS
    }
    if not candidates:
        return set()
    content_nodes = _collect_subtrees(nodes, _filter_by_role(nodes, *_CONTENT_ROLES))
    next_sibling, last_seen_child = {}, {}
    for node in reversed(nodes):
        next_sibling[node], last_seen_child[node.parent] = (
            last_seen_child.get(node.parent),
            node,
        )
    non_link_text_nodes = _collect_with_ancestors(
        node for node in nodes if _non_link_text_length(node) > node.n_linked
    )

    def is_common_phrase(node: Node) -> bool:
        introduces_unique_text = (
            node.tag in HEADING_TAGS - {"h1"}
            and next_sibling[node]
            and next_sibling[node] not in recurring
        )
        return node in non_link_text_nodes and (
            node in content_nodes
            or node.tag in _LIST_ITEM_TAGS
            or bool(introduces_unique_text)
        )

    return _collect_subtrees(nodes, set(filter(is_common_phrase, candidates)))


def remove_template_subtrees(
    nodes: list[Node],
    page_counts: Mapping[int, int],
    n_host_pages: int,
    rule: TemplateRule,
) -> list[Node]:
    """Remove template subtrees. ``page_counts`` maps a subtree's digest to the number of the host's pages containing it."""

    def find_recurring(is_prose: bool) -> set[Node]:
        counted_nodes = (node for node in nodes if node.digest in page_counts)
        return {
            node
            for node in counted_nodes
            if rule.applies(page_counts[node.digest], n_host_pages, is_prose)
        }

    strict_matches = find_recurring(is_prose=True)
    loose_matches = find_recurring(is_prose=False)
    if not strict_matches and not loose_matches:
        return nodes
    # Remove the strict matches first: text length only locates the article once the static template is gone.
    nodes = _remove_subtrees(
        nodes, strict_matches - _find_common_phrases(nodes, strict_matches)
    )
    text_len = _sum_subtrees(nodes, _non_link_text_length)
    articles = _filter_by_role(nodes, "article")
    prose_nodes = _collect_subtrees(
        nodes,
        articles | {node for node in nodes if node.tag in PROSE_TAGS or not node.tag},
    )
    prose_nodes |= _collect_with_ancestors(
        articles
        | {
            node
            for node in nodes
            if node.tag == "h1" or 2 * text_len[node] > text_len[nodes[0]]
        }
    )
    return _remove_subtrees(nodes, loose_matches - prose_nodes)
