"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within each source, the cumulative sum of expected copies is shifted by a single random offset, and a document is
emitted once for each integer in its interval. Because documents are ordered by size, the sampled word count of a
source differs from its target by less than the length of its longest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lendrisk.llm.frames import (
    ScratchDir,
    broadcast_if_small,
    identity,
    scratch_space,
    stored,
)
from lendrisk.llm.repeats import number_duplicates
from lendrisk.llm.words import WORD_PATTERN
from lendrisk.operators.joins import join_lookup
from lendrisk.operators.ordering import running_totals

# Decimal sums are exact, so the sample does not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(20, 12)"
_OFFSET_STEPS = 10**9


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that determine how many words to sample from each source.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where unlisted sources get weight 0, or a sequence
    cycled over the sources in code point order, nulls last. The total target is ``budget`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed among
    the other sources.
    """

    weights: DataFrame | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 42


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``text``, ``source``) appears in the mixture.

    The output columns are ``doc_id``, ``size`` (word count of the full text), ``source_size``, the source's
    ``target``, ``taken`` (sampled words, including repeats), ``source``, ``expected_copies`` and ``copies``.

    Null or empty text has size 0, a source with no words gets no copies, and null is treated as a regular source.
    Ties in size are broken by a seeded hash, so the result is deterministic. Duplicate rows are sampled separately,
    and IDs, including nulls, pass through unchanged. Other columns are ignored, and empty input returns no rows.
    """
    with scratch_space(docs.sparkSession) as scratch:
        return stored(
            _sample_copy_counts(docs, config, scratch).select(
                "identity.doc_id",
                "size",
                "source_size",
                "target",
                (col("copies") * col("size")).alias("taken"),
                when(~col("origin.missing"), col("origin.name")).alias("source"),
                col("expected").cast("double").alias("expected_copies"),
                "copies",
            )
        )


def mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, leaving all columns unchanged.

    Rows with the same ID, text and source cannot be joined back to their individual copy counts, which differ by at
    most one. Each gets the group minimum (``fewest``), and the remainder (``favoured``) is assigned one copy per row.
    """
    with scratch_space(docs.sparkSession) as scratch:
        copy_counts = stored(
            _sample_copy_counts(docs, config, scratch)
            .groupBy(struct("origin", "identity").alias("key"))
            .agg(
                count("*").alias("n_rows"),
                F.min("copies").alias("fewest"),
                F.sum("copies").alias("total"),
            )
            .filter("total > 0")
            .selectExpr(
                "key", "n_rows", "fewest", "total - fewest * n_rows AS favoured"
            )
        )
    join_key = struct(
        _source_key(docs).alias("origin"), identity(docs).alias("identity")
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("document"))
    sampled = number_duplicates(
        keyed_docs, "key", copy_counts.filter("favoured > 0")
    ).join(broadcast_if_small(copy_counts), "key")
    copies = col("fewest") + (col("repeat") < col("favoured")).cast("int")
    return sampled.withColumn("copy", explode(array_repeat(lit(0), copies))).select(
        "document.*"
    )


def _source_key(df: DataFrame) -> Column:
    """Build a non-null key from ``source`` that sorts the null source last."""
    source = df["source"].cast("string")
    return struct(
        source.isNull().alias("missing"), coalesce(source, lit("")).alias("name")
    )


def _sample_copy_counts(
    docs: DataFrame, config: MixtureConfig, scratch: ScratchDir
) -> DataFrame:
    """Return the source statistics and sampled ``copies`` for each row of ``docs``, without the text."""
    doc_sizes = scratch.save(
        docs.select(
            _source_key(docs).alias("origin"),
            identity(docs).alias("identity"),
            zeroifnull(regexp_count(docs["text"], lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    source_sizes = scratch.save(
        doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("units")
        )
    )
    sources = _with_targets(
        scratch.save(_with_weights(source_sizes, config.weights)), config
    )
    source_copies = (col("units") * col("expected").cast("decimal(16, 12)")).cast(
        "decimal(27, 12)"
    )
    sources = scratch.save(
        running_totals(sources, ["origin"], {"end": source_copies}).withColumn(
            "start", col("end") - source_copies
        )
    )
    tiebreak = xxhash64(lit(config.seed), "identity")
    joined = join_lookup(doc_sizes, sources, ["origin"], spread_by="serial").withColumn(
        "tiebreak", tiebreak
    )
    # The serial column only breaks ties between duplicates, so it spreads them over tasks without changing the result.
    cumulative = running_totals(
        joined, ["origin", "size", "tiebreak", "serial"], {"so_far": col("expected")}
    )
    offset = (
        pmod(xxhash64(lit(config.seed), "origin"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    interval_end = (col("so_far") - col("start").cast("decimal(30, 12)")) + offset.cast(
        _DECIMAL_TYPE
    )
    return cumulative.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - col("expected"))).cast("int"),
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key(weights).alias("origin")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    if not weights or min(weights) < 0:
        raise ValueError(
            "a pattern of weights needs at least one weight, and none below 0"
        )
    ranked = running_totals(sources, ["origin"], {"rank": lit(1)})
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(col("rank") - 1) % len(weights)]
    ).drop("rank")


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` word count and ``expected`` copies per document.

    Iteratively raises the words per unit of weight until the shortfall from capped sources is redistributed.
    """
    cap = config.max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = cap >= words_per_weight * weight
        sums = (
            F.sum(when(~is_uncapped, cap)),
            F.sum(when(is_uncapped, weight)),
            F.sum("source_size"),
        )
        capped_words, uncapped_weight, total_words, n_uncapped = sources.agg(
            *map(zeroifnull, sums), count_if(is_uncapped)
        ).first()
        if n_uncapped == prev_n_uncapped or not uncapped_weight:
            break
        words_per_weight = max(
            (config.budget * total_words - capped_words) / uncapped_weight,
            words_per_weight,
        )
        prev_n_uncapped = n_uncapped
    target = least(cap.cast("double"), words_per_weight * weight)
    expected_copies = zeroifnull(try_divide(target, "source_size")).cast(_DECIMAL_TYPE)
    return sources.withColumns({"target": target, "expected": expected_copies})
