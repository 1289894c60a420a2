"""Extract the main text of web pages by removing each site's template.

1. Parse each page and hash every subtree, seeded with the page's host.
2. Count the pages containing each hash and join the counts of recurring hashes back to their
   pages. Grouping by hash distributes a large host across all tasks, and hot hashes are salted.
3. Remove the template subtrees. Boilerplate that varies between pages, such as comments and rotating
   ads, is removed using markup heuristics, as is the template of a host with few pages.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    make_valid_utf8,
    struct,
    xxhash64,
)

from motecast.llm.frames import materialize, with_group_aggregates
from motecast.llm.html_content import (
    TemplateRule,
    extract_page_text,
    remove_template_subtrees,
)
from motecast.llm.html_tree import Node, parse_html
from motecast.llm.urls import extract_host

_SIGN_BIT = 1 << 63


def _page_key() -> Column:
    return xxhash64("page_id", "url", "html").alias("page")


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Node]]]:
    """Yield each page's host hash and parsed nodes.

    The host hash is counted as an extra subtree on every page, which gives the host's page count.
    """
    for host, html in zip(batch["host"], batch["html"]):
        host_hash = xxhash.xxh64_intdigest((host.as_py() or "").encode())
        yield host_hash, parse_html(html.as_py() or "", host_hash)


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        article_hashes, subtree_hashes = [], []
        for host_hash, nodes in _parse_pages(batch):
            # A paragraph's text node recurs exactly when the paragraph does, so it needs no separate count.
            digests = {
                node.digest
                for node in nodes[1:]
                if node.tag or node.parent.tag not in ("p", "li", "h1")
            }
            article_hashes.append(
                xxhash.xxh64_intdigest(extract_page_text(nodes).encode()) - _SIGN_BIT
            )
            subtree_hashes.append(
                [digest - _SIGN_BIT for digest in (host_hash, *digests)]
            )
        columns = (
            batch["page"],
            pa.array(article_hashes, pa.int64()),
            pa.array(subtree_hashes, pa.list_(pa.int64())),
        )
        yield pa.record_batch(list(columns), ["page", "article", "subtrees"])


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch], rule: TemplateRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_template_chars = [], []
        for (host_hash, nodes), subtree_counts in zip(
            _parse_pages(batch), batch["recurring"]
        ):
            page_counts = {
                entry["subtree"] + _SIGN_BIT: entry["n_pages"]
                for entry in subtree_counts.as_py() or ()
            }
            content_nodes = remove_template_subtrees(
                nodes, page_counts, page_counts.get(host_hash, 0), rule
            )
            texts.append(extract_page_text(content_nodes))
            n_template_chars.append(
                sum(len(node.text) for node in nodes)
                - sum(len(node.text) for node in content_nodes)
            )
        columns = (
            batch["page_id"],
            batch["url"],
            pa.array(texts, pa.string()),
            pa.array(n_template_chars, pa.int64()),
        )
        yield pa.record_batch(
            list(columns), ["page_id", "url", "text", "n_template_chars"]
        )


def _find_recurring_subtrees(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the recurring subtrees of each ``page`` as an array, each with its ``n_pages`` count."""
    pages_with_host = pages.where("host IS NOT NULL").select("page", "host", "html")
    page_hashes = materialize(
        pages_with_host.mapInArrow(
            _hash_subtrees, "page long, article long, subtrees array<long>"
        ),
        "subtrees",
    )
    page_subtrees = page_hashes.select(
        "page", "article", explode("subtrees").alias("subtree")
    )
    subtree_counts = with_group_aggregates(
        page_subtrees, ["subtree"], "page", count_distinct("article").alias("n_pages")
    )
    recurring_subtrees = subtree_counts.where(
        col("n_pages") >= min(rule.min_pages, rule.min_prose_pages)
    )
    recurring_by_page = recurring_subtrees.groupBy("page").agg(
        collect_set(struct("subtree", "n_pages")).alias("recurring")
    )
    return materialize(recurring_by_page, "recurring-subtrees")


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Extract the main text from each row of ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_template_chars``. The text contains
    the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed to single spaces.

    Pages with the same article are counted once, so neither copies nor duplicate rows cause an
    article to be classified as template. Template thresholds are inclusive, and equally ranked
    articles on one page are all kept. A page whose URL is null or has no host is cleaned using
    markup heuristics only.

    Null, empty or text-free HTML produces an empty string. Malformed HTML is parsed on a best-effort
    basis, and very long or deeply nested HTML is not truncated. Other input columns are ignored,
    regardless of their names. Empty input produces empty output.
    """
    html = make_valid_utf8("html").alias("html")
    keyed_pages = pages.select(
        _page_key(),
        col("page_id").cast("long"),
        "url",
        extract_host("url").alias("host"),
        html,
    )
    pages_with_counts = keyed_pages.join(
        _find_recurring_subtrees(keyed_pages, rule), "page", "left"
    )
    schema = "page_id long, url string, text string, n_template_chars long"
    extracted_df = pages_with_counts.mapInArrow(
        partial(_extract_text_batches, rule=rule), schema
    )
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_chars"
    )
