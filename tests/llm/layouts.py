"""Synthetic web pages for tests, rendering the same page sections in different HTML layouts."""

import html
import random
from collections.abc import Callable

from tests.llm.corpus import prose

SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}
TABLE_CELL_PARTS = ("menu", "story", "sidebar", "comments")


def _wrap_in_tag(tag: str, attributes: str, inner: str) -> str:
    return f"<{tag}{attributes}>\n{inner}</{tag}>\n"


def _descriptive_classes(part: str, inner: str) -> str:
    return _wrap_in_tag("div", f' class="{part}"', inner)


def _semantic_tags(part: str, inner: str) -> str:
    return (
        _wrap_in_tag(SEMANTIC_TAGS[part], "", inner)
        if part in SEMANTIC_TAGS
        else _descriptive_classes(part, inner)
    )


def _obfuscated_classes(part: str, inner: str) -> str:
    return _wrap_in_tag("div", f' class="x{part[::-1]}"', inner)


def _numbered_classes(part: str, inner: str) -> str:
    return _wrap_in_tag("div", f' class="c{sum(part.encode())}"', inner)


def _plain_divs(part: str, inner: str) -> str:
    return _wrap_in_tag("div", "", inner)


def _table_cells(part: str, inner: str) -> str:
    return _wrap_in_tag(
        "td" if part in TABLE_CELL_PARTS else "table" if part == "page" else "div",
        "",
        inner,
    )


LAYOUTS: dict[str, Callable[[str, str], str]] = {
    "semantic": _semantic_tags,
    "telling": _descriptive_classes,
    "scrambled": _obfuscated_classes,
    "numbered": _numbered_classes,
    "bare": _plain_divs,
    "table": _table_cells,
}


def make_page_and_article(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and its article text. Ads, teasers and comments vary per page, just like the article."""
    wrap = LAYOUTS[layout]
    rng = random.Random(page_id)
    article_blocks = []

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            prose(rng.getrandbits(32), rng.randint(min_words, max_words)).split()
        )

    def add_block(tag: str, min_words: int, max_words: int) -> str:
        prefix = f"{make_text(min_words, max_words)} & "
        link_text = make_text(1, 2)
        article_blocks.append(prefix + link_text)
        return f"<{tag}>{html.escape(prefix)}<a href=/x>{link_text}</a></{tag}>"

    def add_section() -> str:
        tag = rng.choice(("p", "p", "p", "h2", "ul", "blockquote"))
        if tag == "ul":
            return f"<ul>{add_block('li', 4, 9)}{add_block('li', 4, 9)}</ul>"
        return (
            add_block(tag, 4, 8) + add_block("p", 20, 60)
            if tag == "h2"
            else add_block(tag, 10, 70)
        )

    story = (
        add_block("h1", 4, 8)
        + add_block("p", 20, 60)
        + "".join(add_section() for _ in range(rng.randint(0, 6)))
    )
    menu = "".join(
        f"<li><a href=/{name}>{name}</a></li>" for name in ("Home", "World", "Sport")
    )
    teasers = "".join(
        f"<li><a href=/t>{make_text(3, 5)}</a> {make_text(5, 12)}</li>"
        for _ in range(3)
    )
    comments = "".join(
        wrap("comment", f"<h5>{make_text(1, 2)}</h5><p>{make_text(10, 70)}</p>")
        for _ in range(rng.randint(0, 7))
    )
    columns = (
        wrap("menu", f"<ul>{menu}</ul>"),
        wrap("story", story),
        wrap(
            "sidebar",
            f"<h3>Most read</h3><ul>{teasers}</ul>{wrap('advert', make_text(8, 20))}",
        ),
        wrap(
            "comments",
            f"<h3>What readers say</h3>{comments}<form><p>Your name<input></form>",
        ),
    )
    parts = (
        wrap("notice", "<p>We use cookies to count our visitors.</p>"),
        wrap("header", "<p>The Daily Example</p>"),
        wrap("advert", make_text(8, 20)) * (page_id % 2),
        wrap("page", "".join(columns)),
        wrap("footer", f"<p>All rights reserved.</p><p>Served in {page_id} ms</p>"),
    )
    return (
        f"<html><head><title>{page_id}</title></head><body>{''.join(parts)}</body></html>",
        "\n\n".join(article_blocks),
    )
