"""A lenient HTML parser that keeps only what text extraction needs: block elements, their text and subtree hashes."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

from motecast.llm.html_labels import Label, parse_labels

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ELEMENTS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_SKIPPED_TAGS = frozenset(
    "template svg select button object canvas audio video datalist".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th caption".split()
)
_BLOCK_TAGS = PROSE_TAGS | set(
    "div section article main header footer nav aside form figure figcaption fieldset legend details summary "
    "address center dialog menu hgroup".split()
)
# Implicit ARIA role of each tag.
_IMPLICIT_ROLES = {
    "article": "article",
    "main": "main",
    "nav": "navigation",
    "aside": "complementary",
    "footer": "contentinfo",
    "dialog": "dialog",
    "menu": "menu",
}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"(?:class|id|role|style)\s*=|hidden")
_RAW_TEXT_TAG_PATTERNS = {
    tag: re.compile(f"<(/?){tag}", re.I) for tag in _RAW_TEXT_ELEMENTS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects strings with thousands of digits.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a single line of text if ``tag`` is empty.

    ``digest`` is a hash of the subtree's tags and text. ``role`` is the explicit or implicit ARIA role.
    """

    tag: str
    parent: "Node | None" = field(default=None, repr=False)
    attributes: dict[str, str] = field(default_factory=dict)
    role: str = ""
    text: str = ""
    n_linked: int = 0
    unread: bool = False
    digest: int = 0
    has_text: bool = False


def _find_raw_text_end(
    markup: str, position: int, tag: str, is_self_closing: bool
) -> int:
    """Return the offset at which the content of a raw text element, such as a script, ends.

    A self-closing slash is honoured only if the element has no matching end tag.
    """
    for match in _RAW_TEXT_TAG_PATTERNS[tag].finditer(markup, position):
        if match[1]:
            return match.start()
        if is_self_closing:
            break
    return position if is_self_closing else len(markup)


def _hides_text(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is an inline ad."""
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    is_inline = tag not in _BLOCK_TAGS and tag not in ("html", "body")
    return is_inline and Label.ADVERT in parse_labels(
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )


def _collapse_whitespace(text: str) -> str:
    """Trim the text and collapse runs of whitespace to single spaces.

    Space is the only printable whitespace character, so most lines take the fast path and skip the split.
    """
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _tokenize_html(markup: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag name, is end tag, raw attributes)`` for each run of text and the tag that follows it."""
    position = 0
    while match := _MARKUP_PATTERN.search(markup, position):
        end_slash, tag, raw_attributes = match.groups("")
        text = markup[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in _RAW_TEXT_ELEMENTS and not end_slash:
            position = _find_raw_text_end(
                markup, position, tag, raw_attributes.endswith("/")
            )
        yield text, tag, bool(end_slash), raw_attributes
    yield markup[position:], "", False, ""


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body")]
        self.open = self.nodes[:]
        self.n_open = defaultdict(int)
        self.pieces = []
        self.n_linked = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        if not self.open[-1].unread:
            self.pieces.append(
                html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.n_linked += self.in_link and len(self.pieces[-1].strip())

    def end_line(self) -> None:
        if not self.pieces:
            return
        if line := _collapse_whitespace("".join(self.pieces)):
            self.nodes.append(
                Node(
                    "",
                    self.open[-1],
                    text=line,
                    n_linked=min(self.n_linked, len(line)),
                    has_text=True,
                )
            )
        self.pieces, self.n_linked = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        raw_attributes, attributes, is_hidden = raw_attributes.lower(), {}, False
        if _RELEVANT_ATTRIBUTE_PATTERN.search(raw_attributes):
            attributes = {
                name: "".join(values)
                for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            is_hidden = _hides_text(tag, attributes)
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self.open[-1].tag == "p" or self.open[-1].tag in tags_to_close:
                self.end(self.open[-1].tag)
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not self.open[-1].unread:
            self.end_line()
        self.in_link |= tag == "a" and "href" in raw_attributes
        # Track an inline element only if it hides text, or if its end tag could be mistaken for that of one that does.
        should_track = is_hidden or tag in _SKIPPED_TAGS or self.n_open[tag]
        if (
            tag in _BLOCK_TAGS
            or should_track
            and tag not in _VOID_TAGS
            and not raw_attributes.endswith("/")
        ):
            parent = self.open[-1]
            role = _IMPLICIT_ROLES.get(tag) or attributes.get("role", "")
            self.nodes.append(
                Node(
                    tag,
                    parent,
                    attributes,
                    role,
                    unread=parent.unread or is_hidden or tag in _SKIPPED_TAGS,
                )
            )
            self.open.append(self.nodes[-1])
            self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            tag = self.open[-1].tag
        if tag in _BLOCK_TAGS and not self.open[-1].unread:
            self.end_line()
        n_open_before = self.n_open[tag]
        while n_open_before and self.n_open[tag] == n_open_before:
            if self.pieces and not self.open[-1].unread:
                self.end_line()
            self.n_open[self.open.pop().tag] -= 1


def parse_html(markup: str, seed: int = 0) -> list[Node]:
    """Parse HTML into a list of nodes in document order, root first. Accepts any string, however malformed or deeply nested."""
    builder = _TreeBuilder()
    for text, tag, is_end_tag, raw_attributes in _tokenize_html(
        markup.removeprefix("\ufeff")
    ):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, raw_attributes)
    builder.end_line()

    # Hash in reverse so children precede their parent. Attributes are excluded because they often vary within a template.
    for node in reversed(builder.nodes[1:]):
        if node.has_text:
            node.digest = xxhash.xxh64_intdigest(
                (node.text or f"<{node.tag}>").encode(), node.digest ^ seed
            )
            node.parent.digest = xxhash.xxh64_intdigest(
                node.digest.to_bytes(8), node.parent.digest
            )
            node.parent.has_text = True
    return [node for node in builder.nodes if node.has_text or not node.parent]
