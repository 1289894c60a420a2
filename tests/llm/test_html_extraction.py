"""Tests for HTML text extraction and site boilerplate removal. All pages and sites are synthetic."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from motecast.llm import plans
from motecast.llm.html_content import TemplateRule, extract_page_text
from motecast.llm.html_extraction import extract_main_text
from motecast.llm.html_tree import parse_html
from motecast.llm.urls import extract_host, extract_section
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import generate_text, add_conflicting_columns

CASES = {
    "<p>a  &amp;\n b&nbsp;&#x1F600;<b>c</b>d &lt;i&gt;<p>e<br>f": "a & b \U0001f600cd <i>\ne\nf",
    "<title>t</title><style>p{}</style><SCRIPT>if (a<b) w('</p>')</SCRIPT><!-- <p>no --><p title='a>b'>1 < 2": "1 < 2",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>g": "a\nb\nc\nd\ne\nf\ng",
    "<p>a<span hidden>b</span> c<svg><text>d</text></svg><button>e</button></p><p style='display: none'>f": "a c",
    "<p>a <span hidden>b<span>c</span>d</span>e": "a e",
    "<div>a<span hidden>never closed</div>b": "a\nb",
    f"<h2 id=side-effects>a &#{'0' * 5000}98; &#{'9' * 5000};": "a b \N{REPLACEMENT CHARACTER}",
    "<header><h1>Site</h1></header><nav>m</nav><article><header><h1>T</h1></header><p>long text</p><aside>s</aside>"
    "<div class='ad-slot'>x</div><form>f</form><footer>e</footer></article><p>outside": "T\nlong text",
    "<main><p>text</p><section id=comments><article>a far longer comment</article></section></main>": "text",
    "<form><div class='page has-sidebar'><h1>T</h1><p>the text</p></div><div class=sidebar>s</div>": "T\nthe text",
    "<div><a href=/>Home</a> | <a href=/n>News</a></div><div><p>See <a href=/x>this long link</a></p>"
    "<p>and more text</p>": "See this long link\nand more text",
    "<div>unmarked banner</div><div><h1>T</h1><div><p>the long article</p></div></div>": "T\nthe long article",
    "<div class='reading download'>kept</div></div></p><p>cut off <a href='x": "kept\ncut off",
    "<div>Site</div><article class='post comments-open'><h2>T</h2><p>the text</p></article>": "T\nthe text",
    "<div>Site</div><div class=content-sidebar-wrap><article><h2>T</h2><p>the text</p></article></div>": "T\nthe text",
    "<div>Site</div><div class=sidebar-left><article class=share><p>the text</p></article></div>": "the text",
    "<div>Site</div><article class=comments><h1>T</h1></article>": "T",
    "<div class=sidebar><article>a teaser</article></div><div><p>the much longer text</div>": "the much longer text",
    "<article><section id=discussion>a</section><section id=side-effects>b</section><div id=related-work>c</div>"
    "<div id=social-policy>d</div><div id=cookies>e</div><div class=share-buttons>x</div><div id=comments>y": "a\nb\nc\nd\ne",
    "<body class=ads><p>a <ins class=adsbygoogle>x</ins>b <span class=advert>y<span>z</span></span><ins>c": "a b c",
    "<script src=/a/>var x=1;</script><p>a</p><script src='b'/><p>c</p><script>var y</script><style/>d": "a\nc\nd",
}


def make_pages_df(*rows):
    records = [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    return add_conflicting_columns(
        make_df("page_id bigint, url string, html string", records)
    )


@pytest.mark.parametrize("page", CASES, ids=lambda page: page[:30])
def test_extracts_text_from_single_page(page):
    assert extract_page_text(parse_html(page)) == CASES[page]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &;!-",
                "p",
                "div",
                "script",
                "h1",
                "li",
                "article",
                "a href",
                "&#0;",
            ]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    text = extract_page_text(parse_html("".join(fragments)))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_removes_unmarked_boilerplate_only_when_repeated_within_host(spark):
    banner = generate_text("banner", 60)
    promo = "Please support us."
    quote = "A line that several writers quote."

    def article_lines(n: int) -> list[str]:
        return [generate_text(n, 12), *[quote] * (n < 5), generate_text(-n - 1, 12)]

    def make_page(n: int, variant: int) -> str:
        body = "".join(f"<p>{line}</p>" for line in [*article_lines(n), promo])
        return f"<div id=x{n}>{banner}</div><div>{body}</div><div>Offer {variant}</div>"

    # Pages 11 to 39 are duplicates of one article, which must not be classified as boilerplate.
    rows = [
        (n, f"https://Big.example:443/{n}", make_page(min(n, 11), n % 3))
        for n in range(40)
    ]
    expected = [(n, "\n".join(article_lines(min(n, 11)))) for n in range(40)]
    for n, url in [(50, "http://small.example/"), (51, None)]:
        rows.append((n, url, make_page(n, 0)))
        expected.append((n, "\n".join([banner, *article_lines(n), promo, "Offer 0"])))
    assert_same_rows(
        extract_main_text(make_pages_df(*rows).repartition(4)).select(
            "page_id", "text"
        ),
        expected,
    )


def test_boilerplate_removal_matches_reference_counts_per_host(spark):
    rng, pages = random.Random(0), []
    for host, size in enumerate([1, 2, 3, 4, 6, 10, 10, 25, 40]):
        for n in range(size):
            promo = [f"Support site {host}."] * (rng.random() < (0.9, 0.4)[host % 2])
            paragraphs = [
                generate_text((host, n), 30),
                *promo,
                generate_text((n, host, 1), 30),
            ]
            banner = ("div", f"Site {host}")
            offer = ("div", f"Offer {rng.randrange(5)}")
            pages.append((host, [banner, *(("p", text) for text in paragraphs), offer]))
    pages_per_host = Counter(host for host, _ in pages)
    block_counts = Counter((host, block) for host, blocks in pages for block in blocks)

    def is_template(host: int, tag: str, text: str) -> bool:
        return block_counts[host, (tag, text)] >= (
            3 if tag == "div" else max(5, 0.7 * pages_per_host[host])
        )

    rows, expected = [], []
    for n, (host, blocks) in enumerate(pages):
        rows.append(
            (
                n,
                f"http://h{host}.example/{n}",
                "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
            )
        )
        expected.append(
            (
                n,
                "\n".join(
                    text for tag, text in blocks if not is_template(host, tag, text)
                ),
            )
        )
    assert_same_rows(
        extract_main_text(make_pages_df(*rows)).select("page_id", "text"), expected
    )
    baseline_df = extract_main_text(
        make_pages_df(*rows), TemplateRule(min_pages=1000, min_prose_pages=1000)
    )
    assert (
        len(
            set(map(tuple, baseline_df.select("page_id", "text").collect()))
            & set(expected)
        )
        == 3
    )


@pytest.mark.parametrize("holder", ["article", "div"])
def test_preserves_headings_and_list_items_shared_across_recipes(spark, holder):
    def recipe_lines(n: int) -> list[str]:
        return [
            f"Dish {n}",
            "Ingredients",
            "salt",
            f"{n} eggs",
            "Method",
            generate_text(n, 20),
        ]

    layout = "<h1>{}</h1><h2>{}</h2><ul><li>{}<li>{}</ul><h2>{}</h2><p>{}<p>Print this recipe."
    rows = [
        (
            n,
            f"http://cook.example/{n}",
            f"<{holder}>{layout.format(*recipe_lines(n))}</{holder}>",
        )
        for n in range(6)
    ]
    actual = extract_main_text(make_pages_df(*rows)).select("page_id", "text")
    assert_same_rows(actual, [(n, "\n".join(recipe_lines(n))) for n in range(6)])


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    url = "http://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (None, None, "é\U0001f600"),
        (3, "::", "<div>" * 20_000 + "deep"),
    ]
    rows += [
        (4, url, f"<p>{long_text}"),
        (5, url, "<a " * 20_000),
        *[(6, url, "<div>same</div>")] * 9,
    ]
    texts = ["", "", "é\U0001f600", "deep", long_text, "", *["same"] * 9]
    expected = [(*row[:2], text, len(text), 0) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(make_pages_df(*rows)), expected)
    assert extract_main_text(make_pages_df()).isEmpty()


def test_extracts_host_and_section_from_url(spark):
    expected = {
        "HTTPS://me@WWW.A.example:8080/News/1?x=/y/": ("www.a.example", "news"),
        "a.example/page#b/c/": ("a.example", ""),
        "http://[::1]/a/": ("[::1]", "a"),
        "/only/path": (None, "only"),
        None: (None, None),
    }
    pages = make_pages_df(*[(0, url) for url in expected])
    actual = pages.select(
        "url", extract_host("url").alias("a"), extract_section("url").alias("b")
    )
    assert_same_rows(actual, [(url, *parts) for url, parts in expected.items()])


def test_plan_extracts_article_from_each_sample_page(spark, sample_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br|b)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            line for block in blocks if (line := " ".join(html.unescape(block).split()))
        )

    data_dir = str(sample_data / "sf0.1")
    expected = [
        (row.page_id, extract_article(row.html))
        for row in plans.read_corpus_table(spark, data_dir, "pages").collect()
    ]
    assert_same_rows(
        plans.page_main_text(spark, data_dir).select("page_id", "text"), expected
    )
