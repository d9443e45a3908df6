"""Parse a web page into an outline of block elements and their direct text content."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags, void tags (no end tag), and tags that contain no body text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("tr", "tbody", "tfoot"), {"td", "th", "tr"}),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. Within a site, elements with the same ``path`` share a style tree node."""

    tag: str
    label: str
    path: int
    parent: Element | None = None
    is_marked_furniture: bool = False
    is_marked_main: bool = False
    children: list[Element] = field(default_factory=list)
    own_chars: int = 0
    link_chars: int = 0

    @property
    def style(self) -> str:
        """The element's layout signature: its child labels in document order."""
        return " ".join([child.label for child in self.children])

    def leaf(self, text: str) -> int:
        """Return the path hash of a ``text`` block directly inside this element."""
        return signed_hash(f" {text}", self.path)


@dataclass(frozen=True)
class Outline:
    """A page's ``elements`` in document order (root first) and its (element, text) ``blocks``."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits in a Spark long."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


def read_outline(html: str, site: str) -> Outline:
    """Parse any text as HTML, repairing unclosed elements. Path hashes are seeded with ``site``."""
    parser = _OutlineParser(Element("", "", signed_hash(site)))
    parser.feed(html)
    parser.close()
    return parser.outline


class _OutlineParser(HTMLParser):
    def __init__(self, root: Element):
        super().__init__()
        self.outline = Outline([root], [])
        self._element = root
        self._open: list[tuple[str, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._n_silent: Counter[str] = Counter()
        self._n_siblings: Counter[tuple[Element, str]] = Counter()
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        names = _tokenize_names(
            attr_map.get("class", ""), attr_map.get("id", ""), attr_map.get("role", "")
        )
        is_boilerplate = not _BOILERPLATE_WORDS.isdisjoint(names)
        skip_text = "hidden" in attr_map or bool(
            _HIDDEN_STYLE_PATTERN.search(attr_map.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            is_main = attr_map.get("role") == "main" or tag == "main"
            self._start_element(tag, names, is_boilerplate, is_main)
        else:
            skip_text = skip_text or is_boilerplate or tag in _NON_CONTENT_TAGS
        self._open.append((tag, skip_text))
        self._n_open[tag] += 1
        if skip_text:
            self._n_silent[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close open elements up to the matching start tag. Formatting tags never close blocks."""
        closes_blocks = tag in _BLOCK_TAGS or tag in self._n_silent
        while self._n_open[tag] and (
            closes_blocks or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag, was_skipped = self._open.pop()
            self._n_open[closed_tag] -= 1
            if was_skipped:
                self._n_silent -= Counter([closed_tag])
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
                self._element = self._element.parent
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._n_silent:
            self._text.append(data)
            if self._n_open["a"]:
                self._element.link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some ``HTMLParser`` versions raise."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip unused line number tracking to avoid an extra pass over the page."""
        return j

    def close(self) -> None:
        super().close()
        self._end_block()

    def _start_element(
        self, tag: str, names: tuple, is_boilerplate: bool, is_main: bool
    ) -> None:
        while (
            (open_tag := self._element.tag) == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(open_tag)
        self._end_block()
        parent = self._element
        label = ".".join((tag, *names))
        path_segment = label
        if label == "div":
            # Sibling divs without a class, id or role can only be distinguished by position.
            self._n_siblings[parent, label] += 1
            path_segment += str(self._n_siblings[parent, label])
        path = signed_hash(path_segment, parent.path)
        self._element = Element(tag, label, path, parent, is_boilerplate, is_main)
        parent.children.append(self._element)
        self.outline.elements.append(self._element)

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.outline.blocks.append((self._element, text))
            self._element.own_chars += len(text)
        self._text.clear()


@lru_cache(maxsize=4096)
def _tokenize_names(*names: str) -> tuple[str, ...]:
    """Split ``names`` into sorted, distinct lowercase words, ignoring page-specific digits."""
    return tuple(sorted({word.lower() for word in _NAME_WORD.findall(" ".join(names))}))
