"""Parse an HTML page into blocks of visible text, each linked to its containing element."""

import json
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import xxhash

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_PROSE_TAGS = TEXT_TAGS | {"td", "th"}
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Words in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog disqus footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's text blocks in the range `[start, end)`.

    `path` is a hash of its DOM path (tags and classes from the root) and is stable across tasks.
    """

    tag: str
    parent: "Element | None"
    path: int
    start: int
    end: int = 0
    styled: bool = False
    invisible: bool = False
    furniture: bool = False


@dataclass(slots=True, eq=False)
class TextBlock:
    """A contiguous run of text, with a count of the characters that are inside links."""

    text: str
    element: Element
    link_chars: int

    @property
    def is_plain_prose(self) -> bool:
        """Whether the containing element is an `h1`, or a prose tag with no CSS class."""
        return self.element.tag == "h1" or (
            self.element.tag in _PROSE_TAGS and not self.element.styled
        )


class Page(HTMLParser):
    """Parses possibly malformed HTML into a `title`, text `blocks` and block-level `elements`."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("", None, -1, 0)
        self.title = ""
        self.blocks: list[TextBlock] = []
        self.elements = [root]
        self._open, self._open_tags = [root], Counter()
        self._holders = [root]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
        # Unparsed input that starts like markup is a truncated tag or comment, so discard it.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self._open:
            self._pop()
        self.title = " ".join(self.title.split())

    def outline(self) -> str:
        """Serialize the page to JSON, without block text, so later stages can skip reparsing."""
        index_of = {element: index for index, element in enumerate(self.elements)}.get
        elements = [
            (
                e.tag,
                index_of(e.parent),
                e.path,
                e.start,
                e.end,
                e.styled,
                e.invisible,
                e.furniture,
            )
            for e in self.elements
        ]
        blocks = [(len(b.text), index_of(b.element), b.link_chars) for b in self.blocks]
        return json.dumps([self.title, elements, blocks], separators=(",", ":"))

    @classmethod
    def restored(cls, outline: str, lines: list[str]) -> "Page":
        """Deserialize a page from `outline`. Each of `lines` must end with its block's text."""
        page = cls("")
        page.title, element_records, block_records = json.loads(outline)
        page.elements = elements = []
        for tag, parent, *fields in element_records:
            elements.append(
                Element(tag, None if parent is None else elements[parent], *fields)
            )
        page.blocks = [
            TextBlock(line[-text_length:], elements[element_index], link_chars)
            for line, (text_length, element_index, link_chars) in zip(
                lines, block_records, strict=True
            )
        ]
        return page

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        is_inline = tag in _INLINE_TAGS or tag in _INVISIBLE_TAGS
        if not is_inline:
            self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._holders[-1].tag == tag:
                self.handle_endtag(tag)
        attributes = dict(attrs)
        self._in_link |= tag == "a" and "href" in attributes
        parent = self._holders[-1]
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            bool(attributes) and _has_boilerplate_name(tag, attributes)
        )
        if is_boilerplate or not is_inline:
            self._flush()
        css_class = attributes.get("class") or ""
        path = _hash_dom_path(parent.path, tag, css_class)
        is_invisible = (
            self._open[-1].invisible or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        )
        element = Element(
            tag,
            parent,
            path,
            len(self.blocks),
            0,
            bool(css_class),
            is_invisible,
            is_boilerplate,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_boilerplate or not is_inline:
            self._holders.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].invisible:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
        elif self._open[-1].tag == "title" and not self.blocks:
            self.title += data

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._in_link &= element.tag != "a"
        if element is self._holders[-1]:
            self._flush()
            self._holders.pop().end = len(self.blocks)
        return element

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(TextBlock(text, self._holders[-1], self._link_chars))
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=1 << 12)
def _hash_dom_path(parent: int, tag: str, style: str) -> int:
    return xxhash.xxh3_64_intdigest(repr((parent, tag, style)).encode()) >> 1


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


def _has_boilerplate_name(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ("html", "body", "main", "h1"):
        return False
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    )
    return not _BOILERPLATE_NAMES.isdisjoint(
        map(str.lower, _NAME_PART_PATTERN.findall(names))
    )
