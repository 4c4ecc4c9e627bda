"""Parse an HTML page into visible text lines, each classified by its enclosing markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones: marked as boilerplate, unmarked, inside `main`, or inside an `article`.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]) .*? (?:</\1(?=[\s>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+) >?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Numeric character references that are far out of range and can make `unescape` fail.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

# HTML tags, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header"
    " hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)

# ARIA roles and class/id keywords that mark an element as boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored"
    " subscribe toolbar".split()
)

# Names with these keywords, such as `has-sidebar`, describe the layout, not the element itself.
LAYOUT_KEYWORDS = frozenset("has no with without".split())


class Line(NamedTuple):
    text: str
    zone: int
    prose: bool


class _Element(NamedTuple):
    """An open element. Nested headings use `outer_zone`, which preserves titles inside headers."""

    tag: str
    block: str
    zone: int
    outer_zone: int
    linked: bool


def extract_page_lines(html: str) -> list[Line]:
    """Return each block's text in document order, with entities decoded and whitespace collapsed.

    `prose` flags paragraphs, headings, list items and table cells inside `main` or `article`.
    Elsewhere, link-only lines are dropped as boilerplate. Unclosed and unmatched tags are tolerated.
    """
    parser, position = _LineParser(), 0
    for token in MARKUP_PATTERN.finditer(html):
        if token.start() > position:
            parser.add_text(html[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element("", "", UNMARKED, UNMARKED, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._home = self._stack[0]
        self._has_link = self._has_own_words = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            block = self._stack[-1].block
            if (block == "p" and tag != "br") or (
                block == tag and tag in IMPLICITLY_CLOSED_TAGS
            ):
                self.close(block)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._stack[-1]
        zone, outer_zone = _classify_zones(tag, attributes, parent)
        block = tag if tag in BLOCK_TAGS else parent.block
        in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
        self._stack.append(_Element(tag, block, zone, outer_zone, in_link))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open[tag]:
            while (closed_tag := self._stack.pop().tag) != tag:
                self._open[closed_tag] -= 1
            self._open[tag] -= 1

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.zone == FURNITURE:
            return
        if "&" in text:
            text = unescape(
                OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        self._home = element
        if element.linked:
            self._has_link = True
        elif not self._has_own_words:
            self._has_own_words = any(map(str.isalnum, text))

    def end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._home
        is_menu = (
            element.zone == UNMARKED and self._has_link and not self._has_own_words
        )
        if text and not is_menu:
            self.lines.append(
                Line(
                    text,
                    element.zone,
                    element.zone >= MAIN and element.block in PROSE_TAGS,
                )
            )
        self._pieces, self._has_link, self._has_own_words = [], False, False


def _classify_zones(tag: str, attributes: str, parent: _Element) -> tuple[int, int]:
    """Return the zone for an element's text and the zone for its nested headings."""
    markers = (
        _classify_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if tag in BOILERPLATE_TAGS:
        markers.add(tag)
    if (tag == "main" or "main" in markers) and "hidden" not in markers:
        return MAIN, MAIN
    if markers:
        is_content_header = markers == {"header"} and parent.outer_zone >= MAIN
        return FURNITURE, parent.outer_zone if is_content_header else FURNITURE
    if tag == "article" and parent.zone != FURNITURE:
        return ARTICLE, ARTICLE
    return parent.outer_zone if tag in HEADING_TAGS else parent.zone, parent.outer_zone


def _classify_attributes(attributes: str) -> set[str]:
    """Return the boilerplate, `main` and `hidden` markers found in an element's attributes."""
    markers = set()
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            for identifier in value.split():
                parts = {part.lower() for part in NAME_PART_PATTERN.findall(identifier)}
                markers |= (
                    set() if parts & LAYOUT_KEYWORDS else parts & BOILERPLATE_KEYWORDS
                )
        elif name == "role" and (
            value.lower() in BOILERPLATE_ROLES or value.lower() == "main"
        ):
            markers.add(value.lower())
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            markers.add("hidden")
    return markers
