"""Parse a web page into a balanced token sequence of block-level start tags, end tags and text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import xxhash

OPEN, CLOSE, TEXT = 0, 1, 2

# Container tags may wrap an article, and block tags end a text block. Any other tag is inline.
CONTAINER_TAGS = frozenset("html body main article section div td center form".split())
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup legend li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Open elements that a start tag implicitly closes when their end tags are omitted.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CELL = frozenset({"p", "td", "th"})
_DEFINITION = frozenset({"p", "dd", "dt"})
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": _DEFINITION,
    "dt": _DEFINITION,
    "td": _CELL,
    "th": _CELL,
    "tr": _CELL | {"tr"},
}
_PARAGRAPH_LIKE_TAGS = _HEADING_TAGS | {"p"}
# Tags, and keywords in class, id and role attributes, that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe toolbar widget""".split()
)

# Comments, declarations and non-text elements are consumed whole. Other tags capture closing slash, name and attributes.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z) | [!?][^>]*+>?
      | (script|style|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (title|noscript|template|svg|iframe|select|button|object|canvas)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|[^>=]++|=)*+)(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)


@dataclass(slots=True)
class Element:
    """A block-level element spanning the tokens from ``start`` to ``end``.

    ``name`` is its tag plus the words of its class and id, ``opening`` is the tag of its first child element, and
    ``role`` is a hash of its path from the root. ``furniture`` flags boilerplate.
    """

    tag: str
    name: str
    parent: "Element | None"
    start: int
    end: int = 0
    opening: str = ""
    role: int = 0
    chars: int = 0
    furniture: bool = False
    in_article: bool = False
    holds_headline: bool = False


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalized text at a ``position`` in the token sequence."""

    text: str
    link_chars: int
    element: Element
    position: int

    @property
    def prose(self) -> int:
        """The block's content score: its number of non-link characters, or 0 for boilerplate."""
        return 0 if self.element.furniture else max(len(self.text) - self.link_chars, 0)


@dataclass(slots=True)
class Outline:
    """A parsed page. Each token hashes a tag or text with its path, so the same text at different paths is distinct."""

    tokens: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_outline(page_html: str) -> Outline:
    """Parse HTML leniently: insert missing end tags, ignore unmatched ones, and drop a truncated tag."""
    builder = _OutlineBuilder()
    parts = _MARKUP.split(page_html)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[3::6], parts[4::6], parts[5::6], parts[6::6]
    ):
        if tag:
            builder.add_tag(tag.lower(), bool(closing_slash), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _OutlineBuilder:
    def __init__(self) -> None:
        self.page = Outline()
        self.open_tags: dict[str, int] = dict.fromkeys(_BLOCK_TAGS, 0)
        self.pieces: list[str] = []
        self.link_chars, self.in_link = 0, False
        self.current = Element("html", "html", None, 0)
        self._enter(self.current)

    def add_text(self, text: str) -> None:
        self.pieces.append(html.unescape(text))
        if self.in_link:
            self.link_chars += len(self.pieces[-1].strip()) + 1

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag == "html" or (tag == "body" and self.open_tags[tag]):
                return
            if is_end_tag:
                self._close_through(
                    self.current.tag
                    if tag in _HEADING_TAGS and self.current.tag in _HEADING_TAGS
                    else tag
                )
            else:
                self._open(tag, attributes)
        elif tag == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "hr":
            self._end_block()

    def finish(self) -> Outline:
        self._end_block()
        self._close_through("html")
        total_chars = self.page.elements[0].chars
        for element in self.page.elements[1:]:
            # Apparent boilerplate, such as a form or an element with class "has-sidebar", may wrap the article itself.
            wraps_page = element.tag in ("body", "main") or (
                element.holds_headline and 2 * element.chars > total_chars
            )
            element.furniture = element.parent.furniture or (
                element.furniture and not wraps_page
            )
        _assign_roles(self.page.elements)
        self.page.tokens = tokens = [0] * len(self.page.kinds)
        for element in self.page.elements:
            tokens[element.start], tokens[element.end] = (
                element.role,
                element.role + CLOSE,
            )
        for block in self.page.blocks:
            tokens[block.position] = _hash(block.text, block.element.role + TEXT)
        return self.page

    def _emit(self, kind: int) -> int:
        self.page.kinds.append(kind)
        return len(self.page.kinds) - 1

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.blocks.append(
                    Block(text, self.link_chars, self.current, self._emit(TEXT))
                )
                self.current.chars += len(text)
            self.pieces, self.link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while self.current.tag in _IMPLIED_END_TAGS.get(tag, _PARAGRAPH_LIKE_TAGS):
            self._close()
        parent = self.current
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag == "header" and not parent.in_article
        )
        name = tag
        if attributes:
            words = [
                word.lower()
                for word in _NAME_WORD.findall(
                    " ".join(_NAME_ATTRIBUTE.findall(attributes))
                )
            ]
            is_boilerplate = (
                is_boilerplate
                or not _BOILERPLATE_WORDS.isdisjoint(words)
                or bool(_HIDDEN.search(attributes))
            )
            # Use only the tag for <body> and <article>, whose classes often include page-specific categories.
            name = tag if tag in ("body", "article") else " ".join([tag, *words])
        parent.opening = parent.opening or tag
        element = Element(tag, name, parent, len(self.page.kinds))
        element.furniture, element.in_article = (
            is_boilerplate,
            parent.in_article or tag in ("article", "main"),
        )
        self._enter(element)

    def _enter(self, element: Element) -> None:
        self._emit(OPEN)
        self.page.elements.append(element)
        self.open_tags[element.tag] += 1
        self.current = element

    def _close_through(self, tag: str) -> None:
        depth = self.open_tags[tag]
        while 0 < depth == self.open_tags[tag]:
            self._close()

    def _close(self) -> None:
        element = self.current
        element.end = self._emit(CLOSE)
        self.open_tags[element.tag] -= 1
        self.in_link = False
        if parent := element.parent:
            parent.chars += element.chars
            if (
                element.holds_headline
                or element.tag == "main"
                or (element.tag == "h1" and parent.tag != "header")
            ):
                parent.holds_headline = True
            self.current = parent


def _assign_roles(elements: list[Element]) -> None:
    """Set each element's ``role`` to a hash of its path.

    Sibling containers with the same name, such as plain layout cells, are disambiguated by their first child tag. Those
    inside an article or next to its headline are authored content, and share a role whatever their first child.
    """
    content_starts = {
        element.parent.start
        for element in elements
        if element.tag == "h1" and element.parent.tag != "body"
    }
    first_child_tags: dict[tuple[int, str], set[str]] = defaultdict(set)
    for element in elements[1:]:
        if element.tag == "article" or element.parent.start in content_starts:
            content_starts.add(element.start)
        elif element.tag in ("div", "td"):
            first_child_tags[element.parent.start, element.name].add(element.opening)
    for element in elements[1:]:
        is_ambiguous = (
            len(first_child_tags.get((element.parent.start, element.name), ())) > 1
        )
        element.role = _hash(
            f"{element.name}>{element.opening}" if is_ambiguous else element.name,
            element.parent.role,
        )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 2
