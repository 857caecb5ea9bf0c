"""Infer each host's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of the host. Tokens emitted by the same template fragment
have equal vectors, while data tokens rarely do. Large, frequent equivalence classes are validated on every page:
their tokens must appear in a consistent order, and two classes may nest but not interleave. The valid classes form
the template, and the text between their tokens fills its slots.

A host may have any number of layouts. Pages with containers too rare for the host template are recursively split
into sublayouts. Each sublayout gets its own template, which refines that of its parent layout.

Occurrence vectors are never materialized. They are represented by hash sums, which support partial aggregation, so
a host may be of any size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    sequence,
    shiftright,
    some,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendrisk.llm.frames import ScratchDir
from lendrisk.llm.html_outline import (
    CLOSE,
    CONTAINER_TAGS,
    OPEN,
    TEXT,
    Element,
    Outline,
    parse_outline,
)
from lendrisk.llm.words import map_text_batches
from lendrisk.operators.joins import BROADCAST_ROWS, join_lookup

_TOKEN_ARROW_TYPE = pa.struct(
    {"token": pa.int64(), "kind": pa.int8(), "n": pa.int32(), "prose": pa.int32()}
)
_TOKENS_DDL = "array<struct<token: bigint, kind: tinyint, n: int, prose: int>>"
_PAGE_ARROW_TYPE = pa.struct(
    {
        "tokens": pa.list_(_TOKEN_ARROW_TYPE),
        "boxes": pa.list_(pa.int64()),
        "story": pa.int64(),
    }
)
_PAGE_DDL = f"struct<tokens: {_TOKENS_DDL}, boxes: array<bigint>, story: bigint>"
_TOKEN_STATS_SCHEMA = pa.schema(
    {
        "layout": pa.string(),
        "token": pa.int64(),
        "anchor": pa.int64(),
        "pages": pa.int64(),
        "share": pa.int64(),
    }
)
# Shares are summed as fixed-point integers (millionths), so the sum is exact and order-independent.
_SHARE_SCALE = 1_000_000
# Sentinel anchors for a top-level class and for a class whose tokens are out of order on a page.
TOP, BROKEN = -1, -2
# Text in repeated containers, such as comments and teasers, is down-weighted by this factor.
_LIST_DISCOUNT = 4


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for including an equivalence class in a template.

    A class must contain a tag, occur on at least ``min_pages`` distinct pages and a ``min_support`` fraction of its
    layout's pages, and be valid on a ``min_valid`` fraction of those. A class whose text averages more than
    ``max_wording`` of the page text is treated as a duplicated article and excluded.
    """

    min_pages: int = 3
    min_support: float = 0.25
    min_valid: float = 0.9
    max_wording: float = 0.75


class ClassMember(NamedTuple):
    """A token's ``rank`` in an equivalence class of ``size`` tokens, identified by its first token, ``head``."""

    head: int
    rank: int
    size: int
    support: int


def infer_templates(
    pages: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Infer templates from ``host`` and ``html``, returning one row per ``layout`` that has a template.

    ``template`` is an array of tokens. Each entry holds the token's class (``head``), its ``rank`` in that class, the
    ``anchor`` token of the enclosing class after which its class is nested and, for a start tag, the mean ``share``
    of a page's slot text inside the element.
    """
    return infer_layouts(pages, config, scratch)[0]


def infer_layouts(
    pages: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the templates and each sublayout page's ``layout``, keyed by ``host`` and ``markup`` (its HTML hash).

    All other pages use their host as the layout. A sublayout is identified by the path of the containers that
    distinguish it, e.g. ``host/7/3``.
    """
    parsed = map_text_batches("html", _tokenize, _PAGE_DDL).alias("parsed")
    tokenized = scratch.save(
        pages.filter("host IS NOT NULL")
        .select("host", xxhash64("html").alias("markup"), parsed)
        .select(
            "host", "markup", xxhash64("parsed.tokens.token").alias("page"), "parsed.*"
        )
    )
    deduped = scratch.save(tokenized.dropDuplicates(["host", "page"])).withColumn(
        "layout", col("host")
    )
    sublayouts = _assign_sublayouts(
        deduped.select("host", "page", "layout", "boxes", "story"), config, scratch
    )
    if sublayouts.isEmpty():
        return _build_layout_templates(deduped, config, scratch), deduped.select(
            "host", "markup", "layout"
        ).limit(0)
    layout_pages = deduped.unionByName(
        scratch.save(deduped.drop("layout").join(sublayouts, ["host", "page"]))
    )
    innermost = scratch.save(
        sublayouts.groupBy("host", "page").agg(F.max("layout").alias("layout"))
    )
    layouts = join_lookup(
        tokenized.select("host", "page", "markup").distinct(),
        innermost,
        ["host", "page"],
        "markup",
    )
    templates = scratch.save(_build_layout_templates(layout_pages, config, scratch))
    return (
        _inherit_templates(layout_pages.select("layout").distinct(), templates),
        layouts.drop("page").dropna(),
    )


def join_templates(pages: DataFrame, templates: DataFrame, spread_by: str) -> DataFrame:
    """Join each page to its layout's materialized ``template``.

    Uses a broadcast join if the total token count is small, and a salted join otherwise.
    """
    (n_tokens,) = templates.agg(zeroifnull(F.sum(F.size("template")))).first()
    broadcast_limit = BROADCAST_ROWS if n_tokens <= BROADCAST_ROWS else 0
    return join_lookup(
        pages, templates, ["layout"], spread_by, broadcast_rows=broadcast_limit
    )


def prose_weights(page: Outline) -> list[int]:
    """Return a weight per token indicating how strongly its text suggests article content."""
    role_counts = Counter(element.role for element in page.elements)
    in_list = {0: False}
    for element in page.elements[1:]:
        is_container = element.tag in CONTAINER_TAGS or element.tag == "li"
        in_list[element.start] = in_list[element.parent.start] or (
            is_container and role_counts[element.role] > 1
        )
    weights = [0] * len(page.tokens)
    for block in page.blocks:
        weights[block.position] = block.prose * (
            1 if in_list[block.element.start] else _LIST_DISCOUNT
        )
    return weights


def slot_shares(
    tokens: list[int], kinds: list[int], weights: list[int]
) -> dict[int, float]:
    """Map each start tag to the share of the page's total weight inside its elements."""
    total = sum(weights) or 1
    running_total = 0
    weight_by_tag = defaultdict(int)
    for token, kind, weight in zip(tokens, kinds, weights):
        if kind == TEXT:
            running_total += weight
        elif kind == OPEN:
            weight_by_tag[token] -= running_total
        else:
            weight_by_tag[token - CLOSE] += running_total
    return {token: weight / total for token, weight in weight_by_tag.items()}


def nest_classes(tokens: list[int], members: dict[int, ClassMember]) -> dict[int, int]:
    """Map each class on a page to its anchor: the token of the enclosing class that precedes its first occurrence.

    Top-level classes map to ``TOP`` and invalid ones to ``BROKEN``. Open class occurrences are tracked on a stack.
    When two classes interleave, the less frequent one is marked invalid.
    """
    anchors: dict[int, int] = {}
    stack: list[tuple[ClassMember, int]] = []
    for token in tokens:
        member = members.get(token)
        if member is None or anchors.get(member.head) == BROKEN:
            continue
        if member.rank == 0:
            anchors.setdefault(member.head, stack[-1][1] if stack else TOP)
        else:
            while (
                stack
                and (top := stack[-1][0]).head != member.head
                and _is_outranked_by(top, member, stack)
            ):
                anchors[stack.pop()[0].head] = BROKEN
            if not stack or stack[-1][0][:2] != (member.head, member.rank - 1):
                anchors[member.head] = BROKEN
                stack = [entry for entry in stack if entry[0].head != member.head]
                continue
            stack.pop()
        if member.rank + 1 < member.size:
            stack.append((member, token))
    return anchors | {member.head: BROKEN for member, _ in stack}


def _is_outranked_by(
    inner: ClassMember, outer: ClassMember, stack: list[tuple[ClassMember, int]]
) -> bool:
    has_lower_priority = (inner.support, inner.size) < (outer.support, outer.size)
    return has_lower_priority and any(member.head == outer.head for member, _ in stack)


def _tokenize(pages: pa.Array) -> pa.Array:
    """Parse each page into its ordered tokens, container roles (``boxes``) and article fingerprint (``story``).

    ``n`` holds the token's count on the page at its first occurrence, and 0 at later occurrences.
    """
    tokenized = []
    for page in (parse_outline(html or "") for html in pages.to_pylist()):
        counts, weights = Counter(page.tokens), prose_weights(page)
        first_seen_counts = [counts.pop(token, 0) for token in page.tokens]
        tokenized.append(
            (
                list(zip(page.tokens, page.kinds, first_seen_counts, weights)),
                _layout_roles(page),
                _article_fingerprint(page, weights),
            )
        )
    return pa.array(tokenized, _PAGE_ARROW_TYPE)


def _layout_roles(page: Outline) -> list[int]:
    """Return the roles that distinguish layouts, excluding boilerplate and an article's plain lists and quotes."""

    def is_container(element: Element) -> bool:
        return (
            element.tag in CONTAINER_TAGS
            or element.name != element.tag
            or element.parent.tag in ("html", "body")
        )

    return sorted(
        {
            element.role
            for element in page.elements[1:]
            if is_container(element) and not element.furniture
        }
    )


def _article_fingerprint(page: Outline, weights: list[int]) -> int:
    """Hash the headlines and the highest-weighted block, which duplicates of an article have in common."""
    headlines = (
        page.tokens[block.position]
        for block in page.blocks
        if block.element.tag == "h1"
    )
    return hash((*headlines, max(zip(weights, page.tokens))[1]))


def _assign_sublayouts(
    pages: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return a (``host``, ``page``, ``layout``) row for every sublayout that a page belongs to.

    A page is grouped by the most frequent of its containers that are too rare for its current layout's template. Each
    sublayout has less than ``min_support`` of its parent's pages, so the iteration count is logarithmic in host size.
    """
    assignments = pages.select("host", "page", "layout").limit(0)
    support = col("support")
    while True:
        containers = pages.select("layout", "page", explode("boxes").alias("box"))
        layout_sizes = scratch.save(pages.groupBy("layout").count())
        container_counts = containers.groupBy("layout", "box").agg(
            count("*").alias("support")
        )
        rare_containers = scratch.save(
            join_lookup(
                container_counts.filter(support >= config.min_pages),
                layout_sizes,
                ["layout"],
                spread_by="box",
            )
            .filter(support < min(config.min_support, 1) * col("count"))
            .drop("count")
        )
        if rare_containers.isEmpty():
            return assignments
        split_keys = (
            join_lookup(
                containers, rare_containers, ["layout", "box"], spread_by="page"
            )
            .dropna()
            .groupBy("layout", "page")
            .agg(F.max(struct("support", "box"))["box"].alias("box"))
        )
        reassigned = scratch.save(
            pages.join(split_keys, ["layout", "page"])
            .withColumn("layout", concat_ws("/", "layout", "box"))
            .drop("box")
        )
        article_counts = scratch.save(
            reassigned.groupBy("layout").agg(count_distinct("story").alias("stories"))
        )
        with_counts = join_lookup(
            reassigned, article_counts, ["layout"], spread_by="page"
        )
        pages = scratch.save(
            with_counts.filter(col("stories") >= config.min_pages).drop("stories")
        )
        assignments = assignments.union(pages.select(*assignments.columns))


def _build_layout_templates(
    pages: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Build a ``template`` for each ``layout`` from its own pages, without inheritance."""
    members = scratch.save(_frequent_classes(pages, config, scratch))
    candidates = scratch.save(
        _collect_templates(members, "token", *ClassMember._fields)
    )
    token_stats = (
        join_templates(pages, candidates, spread_by="page")
        .mapInArrow(
            _aggregate_token_stats,
            "layout string, token bigint, anchor bigint, pages bigint, share bigint",
        )
        .groupBy("layout", "token", "anchor")
        .agg(F.sum("pages").alias("pages"), F.sum("share").alias("share"))
        .groupBy("layout", "token")
        .agg(
            F.max(when(col("anchor") != BROKEN, struct("pages", "anchor")))[
                "anchor"
            ].alias("anchor"),
            (F.sum(when(col("anchor") != BROKEN, col("pages"))) / F.sum("pages")).alias(
                "valid"
            ),
            (F.sum("share") / F.sum("pages") / _SHARE_SCALE).alias("share"),
        )
    )
    valid_members = members.join(
        token_stats.filter(col("valid") >= config.min_valid), ["layout", "token"]
    )
    return _collect_templates(valid_members, "token", "head", "rank", "anchor", "share")


def _inherit_templates(layouts: DataFrame, templates: DataFrame) -> DataFrame:
    """Merge each layout's template with those of its ancestors, keeping the deepest layout's entry for each token."""
    depth = explode(sequence(lit(1), F.size(split("layout", "/")))).alias("depth")
    ancestors = layouts.select(col("layout").alias("heir"), depth)
    tokens = (
        join_templates(
            ancestors.withColumn("layout", expr("substring_index(heir, '/', depth)")),
            templates,
            "heir",
        )
        .select(
            col("heir").alias("layout"), "depth", explode("template").alias("entry")
        )
        .groupBy("layout", "entry.token")
        .agg(max_by("entry", "depth").alias("entry"))
    )
    return _collect_templates(
        tokens.select("layout", "entry.*"), "token", "head", "rank", "anchor", "share"
    )


def _frequent_classes(
    pages: DataFrame, config: TemplateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``layout``, ``token`` and the ``ClassMember`` fields for each token in a frequent equivalence class.

    The row count per layout is bounded by the tokens per page divided by ``min_support``.
    """
    page_prose = aggregate(
        "tokens.prose", lit(1).cast("long"), lambda acc, prose: acc + prose
    )
    occurrence_hash = xxhash64("page", "n")
    vectors = (
        pages.select("layout", "page", page_prose.alias("page_prose"), "tokens")
        .select(
            "layout",
            "page",
            "page_prose",
            posexplode("tokens").alias("position", "entry"),
        )
        .select("layout", "page", "page_prose", "position", "entry.*")
        .filter("n > 0")
        .groupBy("layout", "token", "kind")
        .agg(
            count("*").alias("support"),
            F.sum(shiftright(occurrence_hash, 32)).alias("vector_sum"),
            bit_xor(occurrence_hash).alias("vector_xor"),
            F.sum("position").alias("position"),
            F.sum(expr(f"bigint(prose) * n * {_SHARE_SCALE} div page_prose")).alias(
                "wording"
            ),
        )
        .filter(col("support") >= config.min_pages)
    )
    layout_sizes = scratch.save(
        pages.groupBy("layout").agg(count("*").alias("layout_pages"))
    )
    classes = (
        join_lookup(vectors, layout_sizes, ["layout"], spread_by="token")
        .filter(col("support") >= config.min_support * col("layout_pages"))
        .groupBy("layout", "support", "vector_sum", "vector_xor")
        .agg(
            sort_array(collect_list(struct("position", "token")))["token"].alias(
                "tokens"
            ),
            some(col("kind") != TEXT).alias("has_tag"),
            F.sum("wording").alias("wording"),
        )
        .filter(
            col("has_tag")
            & (col("wording") <= config.max_wording * _SHARE_SCALE * col("support"))
        )
    )
    head = col("tokens")[0].alias("head")
    size = F.size("tokens").alias("size")
    return classes.select(
        "layout", "support", head, size, posexplode("tokens").alias("rank", "token")
    )


def _collect_templates(tokens: DataFrame, *fields: str) -> DataFrame:
    return tokens.groupBy("layout").agg(
        sort_array(collect_list(struct(*fields))).alias("template")
    )


def _aggregate_token_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count pages and sum slot shares by layout, candidate token and anchor within each batch."""
    for batch in batches:
        candidates: dict[str, dict[int, ClassMember]] = {}
        token_stats: dict[tuple[str, int, int], list[int]] = defaultdict(lambda: [0, 0])
        for layout, template, page in zip(
            batch["layout"].to_pylist(), batch["template"], batch["tokens"]
        ):
            if layout not in candidates:
                candidates[layout] = {
                    entry.pop("token"): ClassMember(**entry)
                    for entry in template.as_py() or []
                }
            members = candidates[layout]
            tokens, kinds, _, prose = (
                values.to_numpy().tolist() for values in page.values.flatten()
            )
            class_anchors = nest_classes(tokens, members)
            token_anchors = {
                token: class_anchors[members[token].head]
                for token in members.keys() & tokens
            }
            slot_weights = [
                weight if token_anchors.get(token, BROKEN) == BROKEN else 0
                for token, weight in zip(tokens, prose)
            ]
            shares = slot_shares(tokens, kinds, slot_weights)
            for token, anchor in token_anchors.items():
                stats = token_stats[layout, token, anchor]
                stats[0] += 1
                stats[1] += round(shares.get(token, 0) * _SHARE_SCALE)
        if token_stats:
            rows = [(*key, *stats) for key, stats in token_stats.items()]
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=_TOKEN_STATS_SCHEMA
            )
