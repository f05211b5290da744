"""Parse HTML into text lines, one per block, annotated with metadata from the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their semantics in the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr noscript q rp rt ruby s samp script select small span strike strong style sub sup "
    "svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_PAGE_ROOT_TAGS = frozenset("body html main".split())

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(ad|advert|advertisement|alert|banner|breadcrumb|comment"
    r"|complementary|consent|contentinfo|cookie|dialog|footer|header|masthead|menu|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsor|sponsored"
    r"|subscribe)s?(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element with its enclosing ``block`` and its own or inherited properties.

    ``is_unseen`` marks hidden or ignored content, and ``is_furniture`` marks boilerplate.
    """

    tag: str = ""
    block: "Element | None" = None
    is_unseen: bool = False
    is_furniture: bool = False
    is_link: bool = False
    in_main: bool = False
    article: "Element | None" = None

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and its ancestor blocks, innermost first."""
        element = self
        while element:
            yield element
            element = element.block


class Line(NamedTuple):
    """The text between two block boundaries, with its containing block."""

    text: str
    block: Element
    is_mostly_links: bool


class Page(NamedTuple):
    """The lines of a parsed page, with flags for the content containers it declares."""

    lines: list[Line]
    has_main: bool
    has_article: bool


def parse_page(html: str | None) -> Page:
    """Parse HTML into lines, decoding character references and collapsing whitespace.

    Malformed markup is tolerated.
    """
    parser = _PageParser()
    parser.feed(html or "")
    parser.close()
    return Page(
        parser.lines, "main" in parser.containers, "article" in parser.containers
    )


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.containers: set[str] = set()
        self._open = [Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE_TAGS and not self._open[-1].is_unseen:
            self._end_line()
        if tag in _VOID_TAGS:
            return
        if tag not in _INLINE_TAGS and self._block.tag in (
            "p",
            tag in _ITEM_TAGS and tag,
        ):
            self.handle_endtag(self._block.tag)
        element = replace(self._open[-1], tag=tag, block=self._block)
        self._classify(element, {name: (value or "").lower() for name, value in attrs})
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if not self._open_tags[tag]:
            return
        if (
            tag in _INLINE_TAGS
            and tag not in _IGNORED_TAGS
            and self._open[-1].tag not in _INLINE_TAGS
        ):
            return
        while True:
            if self._open[-1].tag not in _INLINE_TAGS and not self._open[-1].is_unseen:
                self._end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_unseen and element.is_furniture == self._block.is_furniture:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * element.is_link

    def parse_marked_section(self, start, report=1):
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self):
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    @property
    def _block(self) -> Element:
        innermost = self._open[-1]
        return innermost.block if innermost.tag in _INLINE_TAGS else innermost

    def _classify(self, element: Element, attributes: dict[str, str]) -> None:
        tag = element.tag
        boilerplate_markers = {tag} & _BOILERPLATE_TAGS
        if attributes and tag not in _PAGE_ROOT_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            boilerplate_markers.update(_BOILERPLATE_NAME_PATTERN.findall(names))
            element.is_unseen |= (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
            )
        if element.article:
            boilerplate_markers.discard("header")
        element.is_unseen |= tag in _IGNORED_TAGS
        element.is_link |= tag == "a" and "href" in attributes
        element.is_furniture |= bool(boilerplate_markers)
        if tag == "main" or attributes.get("role") == "main":
            element.in_main, element.is_furniture = True, False
            self.containers.add("main")
        if tag == "h1" and not element.is_unseen:
            self._acquit(element)
        if tag == "article" and not (element.is_furniture or element.is_unseen):
            element.article = element.article or element
            self.containers.add("article")

    def _acquit(self, headline: Element) -> None:
        """Clear the boilerplate flag on an article's headline and its ancestors.

        This overrides any classification based on their class names.
        """
        if not self._open_tags["article"] or "article" in self.containers:
            return
        if any(self._open_tags[tag] for tag in _BOILERPLATE_TAGS - {"form", "header"}):
            return
        self.containers.add("article")
        article = None
        for element in (*self._open, headline):
            article = article or (element if element.tag == "article" else None)
            element.is_furniture, element.article = False, article

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._block, 3 * self._link_chars > 2 * len(text))
            )
        self._pieces, self._link_chars = [], 0
