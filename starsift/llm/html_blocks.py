"""Parse a web page into leaf text blocks, each with its ancestor tag path."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from itertools import groupby
from operator import or_
from typing import NamedTuple

# HTML tags that indicate each page role.
ROLE_TAGS = {
    "article": "article",
    "main": "main",
    "heading": "h1 h2 h3 h4 h5 h6",
    "header": "header",
    "footer": "footer",
    "menu": "menu nav",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "fieldset form",
}
# Keywords in class, id and role attributes that indicate each boilerplate role.
ROLE_WORDS = {
    "header": "header masthead topbar",
    "footer": "colophon contentinfo copyright footer",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social",
    "sidebar": "aside complementary recommended related sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "form": "form login newsletter search signup subscribe",
    "advert": "ad ads advert advertisement advertising banner promo sponsor sponsored",
    "comment": "comment comments discussion replies reply respond",
}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate({**ROLE_TAGS, **ROLE_WORDS})}
BOILERPLATE = sum(ROLE_BITS[role] for role in ROLE_WORDS)
PATH_BITS = 128

# Block-level tags, void tags, and tags whose content is never page text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open blocks that each start tag implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_TAG_BITS = {
    tag: ROLE_BITS[role] for role, tags in ROLE_TAGS.items() for tag in tags.split()
}
_WORD_BITS = {
    word: ROLE_BITS[role]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
# Suffixes that may follow a role keyword without a separator, as in "commentlist".
_NAME_SUFFIX = re.compile(
    "(?<=..)(?:area|bar|block|box|container|links|list|section|slot|wrap)$"
)
# Roles that make an inline element a separate leaf block.
_INLINE_ROLES = sum(ROLE_BITS[role] for role in ("advert", "comment", "menu", "notice"))
# Tags that group paragraphs into a page section.
_CONTAINER_TAGS = frozenset("article aside body div footer form main section".split())
# Names such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False, slots=True)
class Element:
    """An element that can contain a leaf block, numbered in document order.

    ``last`` is the number of its last descendant, and ``roles`` is a bitmask of its own boilerplate
    roles. ``mark`` is the nearest element with a boilerplate role, either itself or an ancestor.
    ``box`` is the nearest ancestor with a container tag, or the root.
    """

    tag: str
    container: "Element | None" = None
    number: int = 0
    path: int = 0
    roles: int = 0
    first_block: int = 0
    mark: "Element | None" = None
    box: "Element | None" = None
    last: float = math.inf
    n_blocks: int = 0

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last

    @property
    def outer_mark(self) -> "Element | None":
        return self.container.mark

    @property
    def has_role_tag(self) -> bool:
        return bool(_TAG_BITS.get(self.tag, 0) & BOILERPLATE)


class Block(NamedTuple):
    """A leaf text block. Inline boilerplate elements split a ``paragraph`` into several blocks."""

    text: str
    element: Element
    link_share: float
    n_links: int
    paragraph: int
    raw: str


def extract_leaf_blocks(html: str) -> list[Block]:
    """Extract the visible text between block tags in document order, tolerating malformed HTML.

    Character references are decoded, and whitespace and line breaks collapse to single spaces.
    """
    return _BlockParser().read(html)


def join_block_text(blocks: Iterable[Block]) -> str:
    """Join leaf blocks into paragraphs separated by blank lines."""
    paragraphs = groupby(blocks, key=lambda block: block.paragraph)
    texts = ("".join(block.raw for block in leaves) for _, leaves in paragraphs)
    return "\n\n".join(" ".join(text.split()) for text in texts)


def _hashed_bit(name: str) -> int:
    return 1 << len(ROLE_BITS) + zlib.crc32(name.encode()) % (
        PATH_BITS - len(ROLE_BITS)
    )


def _path_bits(tag: str, attributes: dict[str, str | None]) -> int:
    """Encode an element as path bits: one per role, plus hashed bits for its tag and names."""
    names = [attributes.get(key) for key in ("class", "id", "role")] + [
        tag * ("-" in tag)
    ]
    joined_names = (
        "" if tag in ("html", "body", "main") else " ".join(filter(None, names))
    )
    words = map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", joined_names)))
    return reduce(or_, map(_word_bits, words), _TAG_BITS.get(tag, 0) | _hashed_bit(tag))


def _word_bits(word: str) -> int:
    role_bit = _WORD_BITS.get(word) or _WORD_BITS.get(_NAME_SUFFIX.sub("", word), 0)
    return role_bit | _hashed_bit(f".{word}")


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class _OpenTag(NamedTuple):
    """An open tag on the parser stack, with the innermost ``element`` and ``block`` at that point."""

    tag: str
    is_unseen: bool
    element: Element
    block: "_OpenTag | None" = None


class _BlockParser(HTMLParser):
    """Parses a single page into leaf blocks."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        root = Element("")
        root.box = root
        self._open = [_OpenTag("", False, root)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._n_links = self._n_elements = self._paragraph = 0

    def read(self, html: str) -> list[Block]:
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        self._end_paragraph()
        while len(self._open) > 1:
            self.handle_endtag(self._open[-1].tag)
        return self.blocks

    @property
    def _block(self) -> _OpenTag:
        return self._open[-1].block or self._open[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        # A block tag inside a hidden inline element, such as an SVG, does not close outer blocks.
        if is_block and self._open[-1].is_unseen == self._block.is_unseen:
            self._end_paragraph()
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._block.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes, (_, is_invisible, element, _) = dict(attrs), self._open[-1]
        bits = _path_bits(tag, attributes)
        has_boilerplate_role = bits & (BOILERPLATE if "-" in tag else _INLINE_ROLES)
        # Inside <pre> and <code>, classes such as "comment" are only for syntax highlighting.
        if (
            is_block
            or has_boilerplate_role
            and not (self._open_tags["pre"] or self._open_tags["code"])
        ):
            self._end_leaf()
            is_main = attributes.get("role") == "main"
            element = self._child(element, "main" if is_main else tag, bits)
        is_invisible = is_invisible or tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        self._open.append(
            _OpenTag(tag, is_invisible, element, None if is_block else self._block)
        )
        self._open_tags[tag] += 1
        self._n_links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._block.is_unseen:
            self._end_paragraph()
        while self._open_tags[tag]:
            open_tag, _, element, _ = self._open[-1]
            if element is not self._open[-2].element:
                self._end_leaf()
                element.last = self._n_elements
                element.n_blocks = len(self.blocks) - element.first_block
            self._open.pop()
            self._open_tags[open_tag] -= 1
            if open_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def _child(self, parent: Element, tag: str, bits: int) -> Element:
        self._n_elements += 1
        element = Element(tag, parent, self._n_elements, first_block=len(self.blocks))
        element.box = parent if parent.tag in _CONTAINER_TAGS else parent.box
        if tag == "main":
            element.path = _path_bits("main", {})
        else:
            element.path, element.roles = parent.path | bits, bits & BOILERPLATE
            element.mark = element if element.roles else parent.mark
        return element

    def _end_leaf(self) -> None:
        """Flush buffered text as a leaf block. Whitespace-only text carries over to the next one."""
        raw = "".join(self._pieces)
        if text := " ".join(raw.split()):
            link_stats = min(1.0, self._link_chars / len(text)), self._n_links
            self.blocks.append(
                Block(text, self._open[-1].element, *link_stats, self._paragraph, raw)
            )
            self._pieces, self._link_chars, self._n_links = [], 0, 0

    def _end_paragraph(self) -> None:
        self._end_leaf()
        self._pieces, self._link_chars, self._n_links = [], 0, 0
        self._paragraph += 1
