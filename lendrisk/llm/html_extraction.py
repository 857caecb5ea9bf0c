"""Extract the main text of web pages from the article slots of each host's inferred template."""

from bisect import bisect_left
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64

from lendrisk.llm.frames import extract_host, scratch_space, stored
from lendrisk.llm.html_outline import (
    CONTAINER_TAGS,
    Block,
    Element,
    Outline,
    parse_outline,
)
from lendrisk.llm.html_templates import (
    TemplateConfig,
    infer_layouts,
    prose_weights,
    slot_shares,
    join_templates,
)
from lendrisk.operators.joins import join_lookup

# The main container is the innermost one with this share of the slot text. The threshold is lower for a container with
# both the headline and the largest slot, and lower still for an <article>.
_MAIN_SHARE = 0.6
_HEADLINED_SHARE = 0.3
_ARTICLE_SHARE = 0.15
# Minimum link density and number of consecutive blocks for a menu.
_MENU_LINK_SHARE, _MENU_BLOCKS = 0.8, 2
_WIDGET_TAGS = ("div", "section")


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the main ``text`` and a ``has_template`` flag for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The template identifies static text and the article slot. Within that slot, elements marked up as ads, forms,
    comments or similar are also removed, since they vary between pages just as articles do. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined by a blank line. Pages are read in full,
    twice, and are shuffled only if the templates, or the lookup of pages that use a host's less common layouts, are too
    large to broadcast.

    Null or empty HTML produces empty text. A page without a host, or whose host has too few pages for a template, falls
    back to its own text distribution. Duplicate pages each get a result but count once for template inference, and ties
    between containers go to the first. Ids pass through, other columns are ignored, and empty input produces no rows.
    """
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    with scratch_space(pages.sparkSession) as scratch:
        templates, layouts = map(
            stored, infer_layouts(pages_with_host, config, scratch)
        )
    pages_with_layout = join_lookup(
        pages_with_host.withColumn("markup", xxhash64("html")),
        layouts,
        ["host", "markup"],
        spread_by="url",
    )
    pages_with_layout = pages_with_layout.withColumn(
        "layout", coalesce("layout", "host")
    )

    @arrow_udf("string")
    def extract_text_udf(
        htmls: pa.Array, tokens: pa.Array, shares: pa.Array
    ) -> pa.Array:
        def to_template(*columns: pa.ListScalar) -> dict[int, float]:
            return dict(
                zip(
                    *(
                        column.values.to_numpy().tolist()
                        for column in columns
                        if column.is_valid
                    )
                )
            )

        outlines = (parse_outline(html.as_py() or "") for html in htmls)
        return pa.array(
            map(main_text, outlines, map(to_template, tokens, shares)),
            pa.string(),
            size=len(htmls),
        )

    return join_templates(pages_with_layout, templates, spread_by="url").select(
        "page_id",
        "url",
        extract_text_udf("html", "template.token", "template.share").alias("text"),
        col("template").isNotNull().alias("has_template"),
    )


def main_text(page: Outline, template: dict[int, float]) -> str:
    """Extract the article text of one page. ``template`` maps the host's template tokens to their slot shares."""
    weights = [
        0 if token in template else weight
        for token, weight in zip(page.tokens, prose_weights(page))
    ]
    shares = slot_shares(page.tokens, page.kinds, weights) | template
    slot_blocks = [
        block
        for block in page.blocks
        if not (block.element.furniture or page.tokens[block.position] in template)
    ]
    containers = _find_matching_containers(
        _find_main_container(page, shares, _top_slot_positions(slot_blocks, shares)),
        page,
    )
    start = _find_article_start(containers[0], slot_blocks)
    article_blocks = [
        block for block in slot_blocks if start <= block.position < containers[-1].end
    ]
    return "\n\n".join(
        block.text
        for block in _remove_menus(
            _remove_widgets(page, article_blocks, shares, template)
        )
    )


def _top_slot_positions(blocks: list[Block], shares: dict[int, float]) -> list[int]:
    """Return the positions of the blocks whose role has the largest slot share."""
    top_role = max(
        (block.element.role for block in blocks), key=shares.get, default=None
    )
    return [block.position for block in blocks if block.element.role == top_role]


def _find_main_container(
    page: Outline, shares: dict[int, float], body_positions: list[int]
) -> Element:
    containers = [
        element
        for element in page.elements
        if element.tag in CONTAINER_TAGS and not element.furniture
    ]
    articles = [
        element
        for element in containers
        if element.tag == "article"
        and (element.holds_headline or shares[element.role] >= _ARTICLE_SHARE)
    ]
    if articles:
        return max(
            articles, key=lambda element: (element.holds_headline, shares[element.role])
        )
    main = containers[0]
    for element in containers:
        # A single block under the headline may be just the lead paragraph, with the body further down.
        has_headline_and_body = (
            element.holds_headline
            and len(body_positions) > 1
            and element.start < body_positions[0]
            and body_positions[-1] < element.end
        )
        if element.end < main.end and shares[element.role] >= (
            _HEADLINED_SHARE if has_headline_and_body else _MAIN_SHARE
        ):
            main = element
    return main


def _find_matching_containers(main: Element, page: Outline) -> list[Element]:
    """Return the containers that the article spans.

    If the role of ``main`` repeats, include all elements with its name and parent role, whatever their first child tag.
    """
    if sum(element.role == main.role for element in page.elements) == 1:
        return [main]
    return [
        element
        for element in page.elements[1:]
        if (element.name, element.parent.role) == (main.name, main.parent.role)
    ]


def _find_article_start(main: Element, slot_blocks: list[Block]) -> int:
    """Return the article's start position: that of its container, or of a preceding headline under the same parent."""
    if main.holds_headline or main.parent is None:
        return main.start
    headline_positions = (
        block.position for block in slot_blocks if block.element.tag == "h1"
    )
    return max(
        (
            position
            for position in headline_positions
            if main.parent.start < position < main.start
        ),
        default=main.start,
    )


def _remove_widgets(
    page: Outline,
    article_blocks: list[Block],
    shares: dict[int, float],
    template: dict[int, float],
) -> list[Block]:
    """Remove template widgets from the article: containers with a static label, and smaller ones after the body."""
    body_positions = _top_slot_positions(article_blocks, shares)
    body_share = max(
        (shares[block.element.role] for block in article_blocks), default=0.0
    )
    label_positions = [
        block.position
        for block in page.blocks
        if page.tokens[block.position] in template
    ]

    def contains_any(element: Element, positions: list[int]) -> bool:
        return bisect_left(positions, element.start) < bisect_left(
            positions, element.end
        )

    def is_widget(element: Element) -> bool:
        if (
            element.tag not in _WIDGET_TAGS
            or element.role not in template
            or element.holds_headline
            or contains_any(element, body_positions)
        ):
            return False
        return contains_any(element, label_positions) or (
            element.start > body_positions[-1] and shares[element.role] < body_share
        )

    widget_starts = set()
    for element in page.elements[1:] if body_positions else ():
        if element.parent.start in widget_starts or is_widget(element):
            widget_starts.add(element.start)
    return [
        block for block in article_blocks if block.element.start not in widget_starts
    ]


def _remove_menus(blocks: list[Block]) -> list[Block]:
    """Remove consecutive link-heavy blocks, and isolated ones that are directly inside a ``div``."""
    content_blocks: list[Block] = []
    for is_link_heavy, group in groupby(
        blocks, lambda block: block.link_chars >= _MENU_LINK_SHARE * len(block.text)
    ):
        group_blocks = list(group)
        if not is_link_heavy or (
            len(group_blocks) < _MENU_BLOCKS and group_blocks[0].element.tag != "div"
        ):
            content_blocks += group_blocks
    return content_blocks
