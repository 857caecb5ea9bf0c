"""Personal data (PII) detection by bootstrapping from context patterns.

Identifiers matched by a rule are the seeds. The words around an identifier or candidate form its patterns, such as
``call me at _``. Confidence is propagated over the bipartite graph of patterns and distinct values: a pattern is
scored from the values it matches, and an unknown value takes the score of its best pattern. This discovers formats
that no rule covers and, through them, patterns that contain no seed.

Plain words and short tokens are too common to treat as candidates everywhere. They are matched only when the caller
supplies them as seeds or when they occur in a trusted pattern.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from lendrisk.llm.frames import (
    ScratchDir,
    broadcast_if_small,
    hash_partition_id,
    scratch_space,
    stored,
)
from lendrisk.llm.identifiers import (
    FORMAT_KINDS,
    Mention,
    finder_of_patterns,
    finder_of_values,
    mentions,
)
from lendrisk.llm.words import map_text_batches
from lendrisk.operators.joins import join_lookup

# Prefix added to the kind of a span inferred from context.
INFERRED_PREFIX = "likely_"
# Approximate number of seeds or patterns sent to every task in one pass over the texts.
SEARCH_TERMS_PER_PASS = 250_000

_MENTION_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(pa.utf8()),
    }
)
_MENTIONS_DDL = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for scoring patterns and deciding which are trusted.

    A pattern's confidence for a kind is ``support / (support + penalty)``. Support is the summed confidence of its
    distinct values of that kind. The penalty is ``conflict_weight`` per value of another kind, ``unknown_weight`` per
    unknown value, plus the smoothing constant ``doubt``. With the defaults, a pattern needs at least five distinct
    seeds to be trusted.
    """

    min_confidence: float = 0.7
    conflict_weight: float = 2.0
    unknown_weight: float = 0.25
    doubt: float = 2.0
    max_iterations: int = 5


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrapping: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``spans`` (``kind``, ``start``, ``end``, ``confidence``) for each row of ``docs`` (``doc_id``, ``text``).

    Offsets are code points in the full text, end exclusive. Spans of ``FORMAT_KINDS`` come first, in that order, then
    the rest by kind; within a kind they are sorted by start. Inferred spans never overlap other spans, and their kind
    is prefixed with ``likely_``. ``seeds`` (``kind``, ``value``) optionally adds known identifiers in any format. Texts
    are scanned once, then again for seeds and for trusted patterns. They are never shuffled, and only hashes of the
    values are persisted.

    Null or empty texts have no spans. Duplicate rows produce duplicate results but add no evidence, and ties go to the
    kind that sorts last. Ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    scanned = stored(_scan_documents(docs, mentions))
    all_mentions = scanned.select("row", inline("mentions"))
    seed_values = all_mentions.select("value", "kind")

    with scratch_space(docs.sparkSession) as scratch:
        if seeds is not None:
            valid_seeds = seeds.dropna(subset=["kind", "value"])
            seed_values = seed_values.union(
                valid_seeds.select(_fingerprint(col("value")), "kind")
            )
            all_mentions = all_mentions.union(
                _search_mentions(
                    docs, valid_seeds.select(lower("value")), finder_of_values, scratch
                )
            )
        graph = scratch.save(
            all_mentions.select(
                explode("patterns").alias("pattern"), "value"
            ).distinct()
        )
        known_values = score_values(graph, seed_values.dropna(), bootstrapping, scratch)
        inferred_span = struct(
            concat(lit(INFERRED_PREFIX), "kind").alias("kind"),
            "start",
            "end",
            "confidence",
        )
        span_window = Window.partitionBy("row").orderBy(
            "start", *map(desc, ("end", "confidence", "kind"))
        )
        inferred = stored(
            all_mentions.filter("kind IS NULL")
            .select("row", "start", "end", "value")
            .join(broadcast_if_small(known_values), "value")
            .unionByName(
                _words_in_patterns(docs, graph, known_values, bootstrapping, scratch)
            )
            .distinct()
            .withColumn(
                "covered_to",
                F.max("end").over(
                    span_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter(col("start") >= zeroifnull("covered_to"))
            .groupBy("row")
            .agg(collect_list(inferred_span).alias("inferred"))
        )
    rule_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: mention.dropFields("value", "patterns").withField(
            "confidence", lit(1.0)
        ),
    )
    spans = sort_array(concat(rule_spans, coalesce("inferred", array())))
    ordered = concat(
        *(filter_spans_by_kind("spans", kind) for kind in FORMAT_KINDS),
        F.filter("spans", lambda span: ~span["kind"].isin(*FORMAT_KINDS)),
    )
    return (
        scanned.join(inferred, "row", "left")
        .select("doc_id", spans.alias("spans"))
        .withColumn("spans", ordered)
    )


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged into the first placeholder."""

    def redact_text(original: str | None, text_spans: list[dict] | None) -> str | None:
        if original is None:
            return None
        parts, position = [], 0
        for span in sorted(text_spans or [], key=lambda span: span["start"]):
            if span["start"] >= position:
                parts += [
                    original[position : span["start"]],
                    f"[{span['kind'].removeprefix(INFERRED_PREFIX).upper()}]",
                ]
            position = max(position, span["end"])
        return "".join([*parts, original[position:]])

    @arrow_udf("string")
    def redact_spans(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), all_spans.to_pylist()), pa.string()
        )

    return redact_spans(text, spans)


def score_values(
    graph: DataFrame,
    seeds: DataFrame,
    bootstrapping: BootstrapConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for seeds and values inferred via the materialized ``graph``."""
    seed_scores = seeds.select("value", "kind", lit(1.0).alias("confidence"))
    known_values = scratch.save(_select_most_confident(seed_scores))
    pattern_sizes = scratch.save(_pattern_sizes(graph))
    n_known = known_values.count()
    for _ in range(bootstrapping.max_iterations):
        trusted = scratch.save(
            find_trusted_patterns(graph, pattern_sizes, known_values, bootstrapping)
        )
        extracted = (
            join_lookup(graph, trusted, ["pattern"], spread_by="value")
            .dropna()
            .select(*known_values.columns)
        )
        known_values = scratch.save(
            _select_most_confident(known_values.union(extracted))
        )
        n_previous = n_known
        n_known = known_values.count()
        if n_known == n_previous:
            break
    return known_values


def find_trusted_patterns(
    graph: DataFrame,
    pattern_sizes: DataFrame,
    known_values: DataFrame,
    bootstrapping: BootstrapConfig,
) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for patterns meeting the threshold, given ``known_values``."""
    # Sum as decimals, which is exact, so that a pattern's score does not depend on row order.
    evidence = (
        join_lookup(graph, known_values, ["value"], spread_by="pattern")
        .dropna()
        .groupBy("pattern", "kind")
        .agg(F.sum(col("confidence").cast("decimal(7, 6)")).alias("support"))
        .groupBy("pattern")
        .agg(
            F.max(struct("support", "kind")).alias("best"),
            F.sum("support").alias("all_support"),
        )
        .join(pattern_sizes, "pattern")
    )
    support = col("best.support").cast("double")
    total_support = col("all_support").cast("double")
    penalty = (
        bootstrapping.conflict_weight * (total_support - support)
        + bootstrapping.unknown_weight * (col("n_values") - total_support)
        + bootstrapping.doubt
    )
    scored = evidence.select(
        "pattern", "best.kind", (support / (support + penalty)).alias("confidence")
    )
    return scored.filter(col("confidence") >= bootstrapping.min_confidence)


def _pattern_sizes(graph: DataFrame) -> DataFrame:
    return (
        graph.groupBy("pattern")
        .agg(count("*").alias("n_values"))
        .filter("n_values > 1")
    )


def _words_in_patterns(
    docs: DataFrame,
    graph: DataFrame,
    known_values: DataFrame,
    bootstrapping: BootstrapConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Find plain words and short tokens in patterns that remain trusted when rescored with those tokens included.

    Patterns of ``FORMAT_KINDS`` are excluded, since such a token cannot be an address, card or full phone number.
    """
    trusted = find_trusted_patterns(
        graph, _pattern_sizes(graph), known_values, bootstrapping
    )
    patterns = scratch.save(
        trusted.filter(~col("kind").isin(*FORMAT_KINDS)).select("pattern")
    )
    matches = _search_mentions(docs, patterns, finder_of_patterns, scratch)
    words = matches.select(
        "row", "start", "end", "value", explode("patterns").alias("pattern")
    )
    edges = graph.union(words.select("pattern", "value")).join(
        broadcast_if_small(patterns), "pattern", "left_semi"
    )
    expanded_graph = scratch.save(edges.distinct())
    still_trusted = find_trusted_patterns(
        expanded_graph, _pattern_sizes(expanded_graph), known_values, bootstrapping
    )
    accepted_patterns = scratch.save(
        still_trusted.filter(~col("kind").isin(*FORMAT_KINDS))
    )
    return (
        join_lookup(words, accepted_patterns, ["pattern"], spread_by="row")
        .dropna()
        .drop("pattern")
    )


def _search_mentions(
    docs: DataFrame, search_terms: DataFrame, make_finder: Callable, scratch: ScratchDir
) -> DataFrame:
    """Search ``docs`` for the strings in single-column ``search_terms``. Return ``row`` and each mention's fields."""
    n_passes = math.ceil(search_terms.count() / SEARCH_TERMS_PER_PASS)
    matches = _scan_documents(docs, mentions).limit(0)
    for pass_index in range(n_passes):
        pass_terms = (
            search_terms.toDF("cue")
            .filter(hash_partition_id("cue", n_passes) == pass_index)
            .toArrow()["cue"]
        )
        matches = matches.union(
            scratch.save(
                _scan_documents(docs, make_finder(set(pass_terms.to_pylist())))
            )
        )
    return matches.select("row", inline("mentions"))


def _select_most_confident(scored_values: DataFrame) -> DataFrame:
    best = scored_values.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _fingerprint(value: Column) -> Column:
    return xxhash64(lower(value))


def _scan_documents(docs: DataFrame, find: Callable[[str], list[Mention]]) -> DataFrame:
    """Return ``doc_id``, ``mentions`` with hashed values, and a ``row`` join key that is stable across passes."""

    def with_hashed_value(mention: Column) -> Column:
        return mention.withField("value", _fingerprint(mention["value"]))

    hashed_mentions = transform(
        map_text_batches("text", partial(_scan_texts, find), _MENTIONS_DDL),
        with_hashed_value,
    )
    return docs.select(
        "doc_id",
        hashed_mentions.alias("mentions"),
        xxhash64("doc_id", "text").alias("row"),
    )


def _scan_texts(find: Callable[[str], list[Mention]], texts: pa.Array) -> pa.Array:
    return pa.array(
        [find(text or "") for text in texts.to_pylist()], pa.list_(_MENTION_ARROW_TYPE)
    )
