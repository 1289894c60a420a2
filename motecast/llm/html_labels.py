"""Classify HTML elements as boilerplate based on their class names and ids.

A name matches only if every word in it is a known keyword. ``ad-slot`` and ``comments-area``
combine a boilerplate keyword with a layout keyword and match, whereas ``comments-open``,
``side-effects`` and ``content-sidebar-wrap`` each contain an ambiguous word and do not.
"""

import re
from enum import Enum, auto


class Label(Enum):
    """A category of page boilerplate."""

    COMMENTS = auto()
    ADVERT = auto()
    FURNITURE = auto()
    HEADER = auto()


# Class and id keywords for each label. If a name matches several labels, the first one takes precedence.
_LABEL_KEYWORDS = {
    Label.COMMENTS: frozenset(
        "comment comments commentlist replies respond disqus".split()
    ),
    Label.ADVERT: frozenset(
        "ad ads advert adverts advertisement adsbygoogle adsense sponsor sponsored promo".split()
    ),
    Label.FURNITURE: frozenset(
        "nav navbar navigation menu topbar toolbar breadcrumb breadcrumbs pagination pager masthead footer foot "
        "sidebar side aside widget related recommended share sharing social tags reply advertising banner "
        "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login copyright".split()
    ),
    Label.HEADER: frozenset({"header", "head"}),
}

# Neutral keywords that only describe an element's scope, position or container.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_LAYOUT_KEYWORDS = _ARTICLE_KEYWORDS | frozenset(
    "site page main global primary secondary user reader readers articles posts stories "
    "top bottom left right upper lower inner outer fixed sticky inline mobile desktop js x "
    "area bar block body box button buttons col column container form icons item items link links list "
    "panel section slot text thread unit wrap wrapper zone".split()
)
_KNOWN_KEYWORDS = _LAYOUT_KEYWORDS.union(*_LABEL_KEYWORDS.values())
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def _classify_name(name: str) -> Label | None:
    words = set(_WORD_PATTERN.findall(name))
    if not words <= _KNOWN_KEYWORDS:
        return None
    label = next(
        (label for label, keywords in _LABEL_KEYWORDS.items() if words & keywords), None
    )
    return None if label is Label.HEADER and words & _ARTICLE_KEYWORDS else label


def parse_labels(attribute_value: str) -> set[Label]:
    """Return the labels matched by the lowercase value of a ``class`` or ``id`` attribute."""
    return set(filter(None, map(_classify_name, attribute_value.split())))
